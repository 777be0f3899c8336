"""Queries for maintenance crews: what to repair next, what came of alarms, how reliable equipment is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast import schemas
from failcast.operators import repairs
from failcast.operators.scoring import standardized
from failcast.plans.readings import curated_readings
from failcast.plans.scoring import DEFAULT_MODEL, saved_model, scored_features
from failcast.sources.bundles import ScoringModel
from failcast.sources.tables import materialise, read_table


def reliability_by_equipment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time between failures, mean time to repair and availability per equipment model."""
    return repairs.reliability(curated_readings(spark, data_dir), read_table(spark, data_dir, "units"),
                               read_table(spark, data_dir, "repairs"))


def alarm_outcomes(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """For every alarm of a saved model: repaired in time, failed, false, or still open."""
    scored = scored_features(curated_readings(spark, data_dir), saved_model(spark, data_dir, model_id))
    rows = materialise(scored.select("unit_id", "cycle", "read_at", "fail", "PRED"), "alarms")
    return repairs.alarm_outcomes(rows, read_table(spark, data_dir, "repairs"))


def main_reason(model: ScoringModel) -> F.Column:
    """The model input that adds most to a reading's margin; the first one on a tie."""
    parts = [F.lit(w).cast("double") * z for w, z in zip(model.weights, standardized(model))]
    return F.coalesce(*[F.when(p == F.greatest(*parts), F.lit(name)) for p, name in zip(parts, schemas.MODEL_INPUTS)])


def site_work_list(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Per site, the units about to fail that nobody has repaired yet, most urgent first, with the main reason."""
    model = saved_model(spark, data_dir, model_id)
    scored = scored_features(curated_readings(spark, data_dir), model)
    rows = scored.select("unit_id", "cycle", F.struct(
        "reading_id", "read_at", "prob_pos", main_reason(model).alias("reason"), "PRED").alias("_reading"))
    latest = rows.groupBy("unit_id").agg(F.max_by("_reading", "cycle").alias("_reading")).select("unit_id", "_reading.*")
    flagged = materialise(latest.where("PRED = 1").drop("PRED"), "flagged")
    return repairs.work_list(flagged, read_table(spark, data_dir, "units"), read_table(spark, data_dir, "repairs"))
