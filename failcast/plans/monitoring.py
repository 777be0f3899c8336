"""How deployed models do on the readings: accuracy, early warnings, drift of their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast import schemas
from failcast.operators import evaluation, features
from failcast.operators.scoring import standardized, with_each_model
from failcast.operators.series import with_running, with_series_columns
from failcast.plans.readings import SERIES, curated_readings
from failcast.plans.scoring import DEFAULT_MODEL, saved_model
from failcast.session import scratch_dir
from failcast.sources import bundles
from failcast.sources.tables import materialise, read_table


def _scored_by_each(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Every reading scored by every complete model."""
    models = bundles.complete_models(read_table(spark, data_dir, "model_terms"))
    # Flags are counted by each model's own thresholds, so none are needed here.
    feats = features.build_features(curated_readings(spark, data_dir), *SERIES, thresholds={})
    return with_each_model(feats, models, keep)


def evaluate_models_on_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Confusion counts, precision, recall, F1 and AUC of every complete model on the labelled readings.

    Incomplete models give no row, and neither do models whose readings hold only one
    label.  The ROC curves are written to ``roc_curves`` below ``out_dir``.
    """
    scored = _scored_by_each(spark, data_dir, schemas.LABEL)
    counts = evaluation.score_counts(scored.withColumnRenamed(schemas.LABEL, evaluation.LABEL))
    evaluation.roc_curve(counts).write.parquet(f"{out_dir or scratch_dir(spark, 'evaluation')}/roc_curves")
    confusion = evaluation.confusion_matrix(counts)
    return (confusion.join(evaluation.rates_of(confusion), "model_id").join(evaluation.roc_auc(counts), "model_id")
            .select("model_id", F.expr("tn + fp + fn + tp").alias("n_rows"), "tn", "fp", "fn", "tp",
                    "precision", "recall", "f1", "auc"))


def failure_warning_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each complete model and failure episode, the unbroken warning directly before it.

    Readings that fail or raise no warning are breaks.  Numbering the breaks of a unit
    puts every warning into one group with the break that ends it, so a warning of
    any length is one aggregation.
    """
    scored = _scored_by_each(spark, data_dir, "unit_id", "cycle", "read_at", "fail")
    failing = F.coalesce("fail", F.lit(False))
    rows = materialise(scored.select("model_id", "unit_id", "cycle", "read_at", failing.alias("failing"),
                                     (~failing & F.coalesce(F.col("PRED") == 1, F.lit(False))).alias("warning")),
                       "warnings")
    series = ["model_id", "unit_id"]
    rows = with_series_columns(rows, series, "cycle", before=1, after=0, carry=["failing"],
                               stages=[{"_before": lambda w: F.lag("failing", 1, False).over(w)}])
    rows = with_running(rows, series, "cycle", name="_breaks", value=(~F.col("warning")).cast("long"), inclusive=False)
    starts = F.col("failing") & ~F.col("_before")
    runs = rows.groupBy(*series, "_breaks").agg(
        F.max(F.when(starts, F.struct("cycle", "read_at"))).alias("start"),
        F.count_if("warning").alias("lead_readings"),
        F.min(F.when(F.col("warning"), F.struct("cycle", "read_at"))).alias("first"))
    return runs.where(F.col("start").isNotNull()).select(
        *series, F.col("start.cycle").alias("start_cycle"), F.col("start.read_at").alias("started_at"),
        "lead_readings", F.col("first.read_at").alias("warned_at"))


def feature_drift_by_month(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Distribution of a model's standardised inputs per month (UTC) and operating regime.

    A drifting input moves away from mean 0 and deviation 1.  Missing presets form
    regimes of their own.
    """
    model = saved_model(spark, data_dir, model_id)
    feats = features.build_features(curated_readings(spark, data_dir), *SERIES, thresholds=model.thresholds)
    inputs = feats.select(F.trunc("read_at", "month").alias("month"), "preset_1", "preset_2",
                          *features.model_inputs(feats))
    z = inputs.select("month", "preset_1", "preset_2",
                      *[e.alias(c) for e, c in zip(standardized(model), schemas.MODEL_INPUTS)])
    regime = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("preset_1", "preset_2")])
    long = materialise(z.withColumn("regime", regime).unpivot(
        ["month", "regime", "preset_1", "preset_2"], schemas.MODEL_INPUTS, "feature", "z"), "standardised-inputs")
    keys = ["month", "regime", "feature"]
    moments = long.groupBy(*keys).agg(
        F.first("preset_1").alias("preset_1"), F.first("preset_2").alias("preset_2"),
        F.count("*").alias("n_readings"), F.count_if(F.col("z").isNull()).alias("n_missing"),
        F.avg("z").alias("mean_z"), F.stddev_pop("z").alias("std_z"))
    levels = {"p05_z": 0.05, "p50_z": 0.5, "p95_z": 0.95}
    found = features.exact_quantile(long, keys, "z", list(levels.values()), out="value").groupBy(*keys).agg(
        *[F.max(F.when(F.col("level") == q, F.col("value"))).alias(name) for name, q in levels.items()])
    return moments.join(found, keys, "left").select(
        "month", "preset_1", "preset_2", "feature", "n_readings", "n_missing", "mean_z", "std_z", *levels)
