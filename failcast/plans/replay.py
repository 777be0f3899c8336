"""Replaying the daily scoring job over history, as each morning's run would have seen the readings.

A run knows the rows loaded by its time.  Scoring a unit's latest reading takes no more
than its last few known readings, and those only change on days when rows of the unit
were loaded.  So each day's loads of a unit are cut to the readings with the largest
cycles before they are shuffled; a fold over the days of a unit then carries the last
known readings along; and a prediction holds until the unit's next change.  The work
grows with the readings and with units times days, never with readings times days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failcast.operators import cleaning, features
from failcast.operators.features import TOTAL
from failcast.operators.scoring import with_prediction
from failcast.plans.readings import raw_readings
from failcast.plans.scoring import DEFAULT_MODEL
from failcast.sources import bundles
from failcast.sources.tables import materialise, read_table

DEPTH = 4  # readings that the longest rolling feature takes


def run_dates(moment: str, hour: int = 7, zone: str = "America/Sao_Paulo") -> F.Column:
    """The date of the first daily run, at ``hour`` o'clock in ``zone``, at or after ``moment``."""
    local = f"convert_timezone('{zone}', {moment})"
    return F.expr(f"date_add(to_date({local} - INTERVAL {hour} HOURS - INTERVAL 1 MICROSECOND), 1)")


def known_readings(loaded: DataFrame, depth: int = DEPTH) -> DataFrame:
    """What is known of each unit after every day that brought rows of it.

    ``loaded`` has unit_id, run_date, cycle, ingested_at, reading_id and further columns.  Returns
    unit_id, run_date, next_date (of the unit's next change, or null) and known: the unit's ``depth``
    readings with the largest cycles, largest first, each in the version loaded last.
    """
    day = Window.partitionBy("unit_id", "run_date").orderBy(F.desc("cycle"))
    top = loaded.withColumn("_place", F.dense_rank().over(day)).where(F.col("_place") <= depth).drop("_place")
    others = [c for c in top.columns if c not in ("unit_id", "run_date", "cycle", "ingested_at", "reading_id")]
    version = F.struct("ingested_at", "reading_id", *others)
    days = (top.groupBy("unit_id", "run_date", "cycle").agg(F.max(version).alias("version"))
            .groupBy("unit_id", "run_date").agg(F.collect_list(F.struct("cycle", "version.*")).alias("loaded"))
            .groupBy("unit_id").agg(F.sort_array(F.collect_list(F.struct("run_date", "loaded"))).alias("days")))
    reading = days.schema["days"].dataType.elementType["loaded"].dataType.simpleString()
    none = f"CAST(array() AS {reading})"
    # Rows loaded on a later day replace those of the same cycle.
    folded = days.selectExpr("unit_id", f"""
        aggregate(days, CAST(array() AS array<struct<run_date: date, known: {reading}>>), (past, day) -> concat(past, array(struct(
            day.run_date AS run_date,
            slice(sort_array(concat(day.loaded, filter(coalesce(try_element_at(past, -1).known, {none}),
                                                       old -> NOT exists(day.loaded, new -> new.cycle = old.cycle))), false),
                  1, {depth}) AS known)))) AS states""")
    return folded.selectExpr("unit_id", """inline(transform(states, (state, i) -> struct(
        state.run_date AS run_date, get(states, i + 1).run_date AS next_date, state.known AS known)))""")


def latest_features(known: DataFrame) -> DataFrame:
    """The model inputs, apart from the medians, of each state's latest reading."""
    first = known.selectExpr("unit_id", "run_date", "next_date", "inline(slice(known, 1, 1))", "known.total AS totals")
    recent = first.withColumn("_recent", F.expr("slice(totals, 1, 3)")).withColumn(
        "_mean", F.expr("aggregate(_recent, 0D, (sum, x) -> sum + x) / size(_recent)"))
    return recent.select(
        *[c for c in first.columns if c not in ("total", "totals")], F.col("total").alias(TOTAL),
        F.expr("CASE WHEN size(totals) > 1 THEN aggregate(totals, 0D, (sum, x) -> sum + x) / size(totals) END")
        .alias("Sum_of_variables_MA"),
        F.expr("""CASE WHEN size(_recent) > 1 THEN
                    sqrt(aggregate(_recent, 0D, (sum, x) -> sum + (x - _mean) * (x - _mean)) / (size(_recent) - 1)) END""")
        .alias("Sum_of_variables_std"))


def daily_watchlist_history(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Units that the daily job would have listed on each day of the past, with the readings known by then.

    Scores each unit's latest known reading with a saved model and its saved medians.  A
    median that is missing or saved twice leaves the prediction open, so the unit isn't listed.
    """
    model = bundles.load_model(read_table(spark, data_dir, "model_terms"), model_id)
    medians = (read_table(spark, data_dir, "model_medians").where(F.col("model_id") == model_id)
               .groupBy("preset_1", "preset_2").agg(F.count("*").alias("n"), F.max("median_total").alias("median"))
               .where("n = 1").drop("n"))
    overall = medians.where("preset_1 IS NULL AND preset_2 IS NULL").first()

    raw = cleaning.nan_sensors_to_null(raw_readings(spark, data_dir)).withColumn("run_date", run_dates("ingested_at"))
    rows = features.with_flags(features.with_row_features(raw), model.thresholds).selectExpr(
        "unit_id", "run_date", "cycle", "ingested_at", "reading_id", "read_at", "preset_1", "preset_2", f"{TOTAL} AS total",
        "Max_value_among_feat", "N_equip_feats_abv_85_pct")
    states = materialise(known_readings(rows), "known-readings")
    last = states.agg(F.max("run_date")).first()[0]
    inputs = features.with_median_deviation(latest_features(states), overall and overall["median"])
    inputs = features.with_regime_deviation(inputs, medians.where("preset_1 IS NOT NULL AND preset_2 IS NOT NULL"))
    listed = with_prediction(inputs, model).where("PRED = 1")
    days = F.sequence("run_date", F.coalesce(F.date_sub("next_date", 1), F.lit(last)))
    return listed.select(F.explode(days).alias("run_date"), "unit_id", "reading_id", "cycle", "read_at", "prob_pos")
