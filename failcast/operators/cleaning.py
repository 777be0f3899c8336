"""Curating raw readings: one current row per unit and cycle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failcast import schemas
from failcast.functions.columns import fail_code, nan_to_null, present_count


def nan_sensors_to_null(df: DataFrame, sensors: Sequence[str] = schemas.SENSORS) -> DataFrame:
    """Replace NaN by NULL in the sensor columns, keeping column order."""
    sensors = set(sensors)
    return df.select(*[nan_to_null(c).alias(c) if c in sensors else F.col(c) for c in df.columns])


def clean_readings(raw: DataFrame, sensors: Sequence[str] = schemas.SENSORS) -> DataFrame:
    """Keep one current row per ``(unit_id, cycle)``.

    Repeated loads of one reading (same ``reading_id``) are identical, so they
    collapse with the rest of the key.  Among re-measurements the latest
    ``ingested_at`` wins, then the larger ``reading_id``.  The ranking window is
    hash-partitioned on ``(unit_id, cycle)``, so even the busiest unit spreads
    over all tasks, and Spark inserts a per-partition group limit before the
    shuffle for the ``rank = 1`` filter.
    """
    w = Window.partitionBy("unit_id", "cycle").orderBy(F.col("ingested_at").desc(),
                                                       F.col("reading_id").desc())
    current = (raw.withColumn("_rank", F.row_number().over(w))
               .where(F.col("_rank") == 1).drop("_rank"))
    return nan_sensors_to_null(current, sensors)


def recode_failure(clean: DataFrame) -> DataFrame:
    """``reading_id`` and ``fail_code``: 1 for true, 0 for false, NULL kept."""
    return clean.select("reading_id", fail_code("fail").alias("fail_code"))


def quality_report(raw: DataFrame, clean: DataFrame, presets: DataFrame,
                   sensors: Sequence[str] = schemas.SENSORS) -> DataFrame:
    """Data-quality counts per source workbook.

    ``n_rows`` counts every stored row, ``n_repeats`` the extra loads; the other
    counts are over the file's distinct readings: superseded (not current),
    without any sensor value, NaN values, a missing preset, or a preset pair
    absent from the regime table.
    """
    per_file_rows = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("reading_id").alias("_n_ids"))
    nan_count = sum((F.isnan(F.col(c)).cast("int") for c in sensors), F.lit(0))
    missing = [nan_to_null(c) for c in sensors]
    distinct_rows = raw.dropDuplicates(["reading_id"])
    regimes = presets.select("preset_1", "preset_2", F.lit(True).alias("_known"))
    current_ids = clean.select("reading_id", F.lit(True).alias("_current"))
    tagged = (distinct_rows
              .join(current_ids, "reading_id", "left")
              .join(F.broadcast(regimes), ["preset_1", "preset_2"], "left"))
    per_file = tagged.groupBy("source_file").agg(
        F.count_if(F.col("_current").isNull()).alias("n_superseded"),
        F.count_if(present_count(missing) == 0).alias("n_no_sensor"),
        F.sum(F.coalesce(nan_count, F.lit(0))).cast("long").alias("n_nan"),
        F.count_if(F.col("preset_1").isNull() | F.col("preset_2").isNull()).alias("n_null_preset"),
        F.count_if(F.col("preset_1").isNotNull() & F.col("preset_2").isNotNull()
                   & F.col("_known").isNull()).alias("n_unknown_regime"))
    return (per_file_rows.join(per_file, "source_file", "left")
            .select("source_file", "n_rows",
                    (F.col("n_rows") - F.col("_n_ids")).alias("n_repeats"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("n_superseded", "n_no_sensor", "n_nan", "n_null_preset",
                                "n_unknown_regime")]))
