"""Reports over each unit's history of clean readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast.functions.columns import normalize_site, ratio
from failcast.operators.features import TOTAL, regime_medians
from failcast.operators.joins import join_small
from failcast.operators.series import DEFAULT_WIDTH, with_position, with_series_columns

KEYS = ["unit_id"]
ORDER = "cycle"


def failure_episodes(clean: DataFrame, *, width: int | None = DEFAULT_WIDTH) -> DataFrame:
    """Maximal runs of consecutive failing rows per unit (gaps in cycles do not break a run).

    Islands are found with two dense positions: a row's position in its unit
    and its position among the unit's failing rows; their difference is
    constant within a run.  Both positions come from two-level scans, and the
    runs from one aggregation, so a long series is never held by one task.
    """
    rows = clean.select("unit_id", "cycle", "read_at", "fail")
    positioned = with_position(rows, KEYS, ORDER, name="_pos", width=width)
    failing = positioned.where(F.col("fail") == F.lit(True))
    ranked = with_position(failing, KEYS, ORDER, name="_frank", width=width)
    return (ranked.groupBy("unit_id", (F.col("_pos") - F.col("_frank")).alias("_island"))
            .agg(F.min("cycle").alias("start_cycle"), F.max("cycle").alias("end_cycle"),
                 F.count(F.lit(1)).alias("n_readings"),
                 F.min_by("read_at", "cycle").alias("started_at"),
                 F.max_by("read_at", "cycle").alias("ended_at"))
            .drop("_island"))


def unit_failure_summary(clean: DataFrame, *, width: int | None = DEFAULT_WIDTH) -> DataFrame:
    """Per unit: readings, failing and unknown counts, episodes, first and last cycle and time."""
    totals = clean.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("fail") == F.lit(True)).alias("n_failing"),
        F.count_if(F.col("fail").isNull()).alias("n_fail_unknown"),
        F.min("cycle").alias("first_cycle"), F.max("cycle").alias("last_cycle"),
        F.min_by("read_at", "cycle").alias("first_read_at"),
        F.max_by("read_at", "cycle").alias("last_read_at"))
    episodes = (failure_episodes(clean, width=width).groupBy("unit_id")
                .agg(F.count(F.lit(1)).alias("n_episodes")))
    return (totals.join(episodes, "unit_id", "left")
            .select("unit_id", "n_readings", "n_failing", "n_fail_unknown",
                    F.coalesce("n_episodes", F.lit(0)).cast("long").alias("n_episodes"),
                    "first_cycle", "last_cycle", "first_read_at", "last_read_at"))


def cycle_gaps(clean: DataFrame, *, width: int | None = DEFAULT_WIDTH) -> DataFrame:
    """Pairs of consecutive rows of a unit whose cycles differ by more than one."""
    rows = clean.select("unit_id", "cycle")
    out = with_series_columns(rows, KEYS, ORDER, before=1, after=0, carry=[],
                              stages=[{"prev_cycle": lambda w: F.lag("cycle", 1).over(w)}],
                              width=width)
    return (out.where(F.col("cycle") - F.col("prev_cycle") > 1)
            .select("unit_id", "prev_cycle", F.col("cycle").alias("next_cycle"),
                    (F.col("cycle") - F.col("prev_cycle") - 1).alias("n_missing")))


def late_readings(clean: DataFrame, *, width: int | None = DEFAULT_WIDTH) -> DataFrame:
    """Readings loaded after a later-cycle reading of the same unit.

    ``overtaken_at`` is the earliest load time among the unit's readings with a
    larger cycle: a suffix minimum, computed as a two-level scan.
    """
    from failcast.operators.series import with_running

    rows = clean.select("reading_id", "unit_id", "cycle", "read_at", "ingested_at")
    out = with_running(rows, KEYS, ORDER, name="overtaken_at", value=F.col("ingested_at"),
                       fn="min", reverse=True, inclusive=False, width=width)
    return (out.where(F.col("overtaken_at") < F.col("ingested_at"))
            .select("reading_id", "unit_id", "cycle", "read_at", "ingested_at", "overtaken_at"))


def regime_profile(featured: DataFrame, presets: DataFrame) -> DataFrame:
    """Per regime: readings, failures and exact median total; unknown pairs included.

    ``featured`` needs ``preset_1``, ``preset_2``, ``fail`` and ``Sum_of_variables``.
    """
    known = featured.where(F.col("preset_1").isNotNull() & F.col("preset_2").isNotNull())
    counts = known.groupBy("preset_1", "preset_2").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("fail") == F.lit(True)).alias("n_failing"))
    medians = regime_medians(known.select("preset_1", "preset_2", TOTAL))
    stats = counts.join(medians.select("preset_1", "preset_2", F.col("median").alias("median_total")),
                        ["preset_1", "preset_2"], "left")
    regimes = presets.select("regime_id", "preset_1", "preset_2", "regime_name")
    return (regimes.join(stats, ["preset_1", "preset_2"], "full")
            .select("regime_id", "preset_1", "preset_2", "regime_name",
                    F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
                    F.coalesce("n_failing", F.lit(0)).cast("long").alias("n_failing"),
                    "median_total"))


def site_failure_rates(clean: DataFrame, units: DataFrame) -> DataFrame:
    """Failure share per normalised site; readings of unregistered units form site NULL.

    Readings are first reduced to per-unit counts (map-side combined), so the
    join with the unit register is between two tables of one row per unit.
    """
    per_unit = clean.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("fail") == F.lit(True)).alias("f"))
    sites = units.select("unit_id", normalize_site("site_code").alias("site"))
    joined = per_unit.join(sites, "unit_id", "left")
    return (joined.groupBy("site")
            .agg(F.count_distinct("unit_id").alias("n_units"),
                 F.sum("n").cast("long").alias("n_readings"),
                 F.sum("f").cast("long").alias("n_failing"))
            .withColumn("fail_share", ratio("n_failing", "n_readings")))


def unregistered_units(clean: DataFrame, units: DataFrame) -> DataFrame:
    """Units with readings but no row in the unit register."""
    per_unit = clean.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("read_at").alias("first_read_at"), F.max("read_at").alias("last_read_at"))
    return per_unit.join(units.select("unit_id"), "unit_id", "left_anti")


def with_known_regime(df: DataFrame, presets: DataFrame) -> DataFrame:
    """Tag rows whose preset pair is in the regime table (``_known``)."""
    regimes = presets.select("preset_1", "preset_2", F.lit(True).alias("_known"))
    return join_small(df, regimes, ["preset_1", "preset_2"], "left")
