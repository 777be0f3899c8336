"""Exact and approximate quantiles per group, with bounded memory per task.

Spark's ``percentile``/``median`` aggregates keep every value of a group in one
buffer, which fails when one group holds a third of a very large table.  The
exact operator here works on the number of rows per distinct value, combined
before the shuffle, so a frequent value costs one row:

1. a sketch cuts each group's distinct values into about ``BINS`` ranges;
2. a running sum over the ranges finds the one that holds each wanted rank;
3. a running sum over the values of that range finds the value at the rank.

Values find their range where they are: gathering them by group would put the largest
group into one task.  The answer does not depend on where the sketch cuts.  The quantile is the common
"linear" one: position ``h = q * (n - 1)`` from 0 in the sorted values,
interpolated between ``floor(h)`` and ``ceil(h)``; ``q = 0.5`` is the usual median.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failcast.operators.joins import join_small
from failcast.sources.tables import materialise

BINS = 1000
FEW_GROUPS = 1 << 14  # groups whose cuts, about 8 KB each, may be sent to every executor
_ALL = "_all"


def exact_quantile(df: DataFrame, groups: Sequence[str], value: str, q: float | str | list[float], *,
                   out: str = "quantile", by_rank: bool = False) -> DataFrame:
    """One row per group having non-NULL values: ``groups``, ``n`` and ``out``.

    ``q`` is a level in [0, 1], or the name of a column holding each group's
    level (so one pass can serve quantiles at different levels), or a list of
    levels, which gives one row per group and level with a column ``level``.  NaN
    counts as missing.  Rows whose group keys are NULL are left out.  The result is small
    (one row per group) and is computed before returning.

    With ``by_rank`` the level is instead a 1-based rank ``k`` and ``out`` is
    the k-th smallest value (no interpolation).
    """
    if isinstance(q, (int, float)) and not by_rank and not 0.0 <= q <= 1.0:
        raise ValueError("q must lie in [0, 1]")
    keys = list(groups) or [_ALL]
    levels = q if isinstance(q, list) else None
    level = F.col(q).cast("double") if isinstance(q, str) else F.lit(None if levels else float(q)).cast("double")
    data = df.select(*[F.col(g) for g in groups], F.col(value).cast("double").alias("_v"), level.alias("_q"))
    if not groups:
        data = data.withColumn(_ALL, F.lit(0))
    data = data.where(F.col("_v").isNotNull() & ~F.isnan("_v")).dropna(subset=keys)
    counts = data.groupBy(*keys, "_v").agg(F.count("*").alias("_c"), F.first("_q").alias("_q"))
    counts = materialise(counts, "value-counts")

    position = F.col("_q") - 1 if by_rank else F.col("_q") * (F.col("n") - 1)
    wanted = materialise(counts.groupBy(*keys).agg(F.sum("_c").alias("n"), F.first("_q").alias("_q"),
                                                   equal_cuts("_v").alias("_cuts")), "value-cuts")
    n_groups = wanted.count()
    binned = (join_small(counts.drop("_q"), wanted.select(*keys, "_cuts"), keys, rows=n_groups, limit=FEW_GROUPS)
              .withColumn("_bin", cuts_below("_cuts", "_v")).drop("_cuts"))
    along = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (binned.groupBy(*keys, "_bin").agg(F.sum("_c").alias("_size"))
            .withColumn("_before", F.coalesce(F.sum("_size").over(along), F.lit(0))))
    if levels:
        wanted = wanted.withColumn("_q", F.explode(F.array(*[F.lit(float(x)) for x in levels])))
    ranks = wanted.withColumn("_h", position).select(*keys, "n", "_q", "_h", F.explode(F.array_distinct(F.array(
        F.floor("_h") + 1, F.ceil("_h") + 1))).alias("_rank"))
    held = (join_small(bins, ranks, keys)
            .where("_before < _rank AND _rank <= _before + _size").drop("_size"))
    inside = Window.partitionBy(*keys, "_bin", "_q", "_rank").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    hits = (join_small(binned, held, [*keys, "_bin"], rows=2 * n_groups * len(levels or [1]))
            .withColumn("_upto", F.col("_before") + F.sum("_c").over(inside))
            .where("_rank <= _upto AND _rank > _upto - _c"))
    low, high = F.min("_v"), F.max("_v")
    share = F.first("_h") - F.floor(F.first("_h"))
    result = hits.groupBy(*keys, "_q").agg(F.first("n").alias("n"), (low + (high - low) * share).alias(out))
    result = result.withColumnRenamed("_q", "level") if levels else result.drop("_q")
    return materialise(result.drop(_ALL) if not groups else result, "quantiles")


def equal_cuts(value: str) -> F.Column:
    """Aggregate: sorted values that cut all others into about ``BINS`` parts with equally many rows."""
    return F.array_distinct(F.percentile_approx(value, F.array(*[F.lit(i / BINS) for i in range(1, BINS)]), 10 * BINS))


def cuts_below(cuts: str, value: str) -> F.Column:
    """How many of the sorted ``cuts`` lie below ``value``, by halving the array."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(BINS.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(
        F.get(F.col(cuts), at + step - 1) < F.col(value), step).otherwise(0))


def approx_quantile(df: DataFrame, groups: Sequence[str], value: str, q: float, *,
                    out: str = "quantile", accuracy: int = 10000) -> DataFrame:
    """One row per group: exact count ``n`` and a value whose rank is within ``n/accuracy``.

    A single aggregation with map-side combining; memory per group is bounded by
    the sketch size, independent of ``n``.  NaN counts as missing.
    """
    groups = list(groups)
    v = F.col(value).cast("double")
    clean = df.select(*groups, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    return clean.groupBy(*groups).agg(F.count("_v").alias("n"),
                                      F.percentile_approx("_v", F.lit(q), accuracy).alias(out))
