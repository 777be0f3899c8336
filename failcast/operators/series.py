"""Row-counted windows over ordered series that stay parallel when one series is huge.

A window partitioned by the series key puts a whole series in one task, so a
unit holding a third of all rows would become a single task.  Instead each
series is cut into segments of ``width`` consecutive order values.  Every
segment receives copies ("halo" rows) of the ``before`` rows that precede it and
the ``after`` rows that follow it in the series, found from a small table of the
rows at segment edges, so that any row frame reaching at most ``before`` rows
back and ``after`` rows ahead gives exactly the result of the unsegmented
window.  Gaps in the order values and empty segments are handled, since the
edge table is ordered by the order column itself.

Usage::

    seg = segment_series(df, ["unit_id"], "cycle", before=4, after=1, carry=["total"])
    w = seg.window()                    # partitionBy(unit_id, _seg).orderBy(cycle)
    out = finish_series(seg.df.select("*", F.lag("total").over(w).alias("prev")))
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SEG = "_seg"
HALO = "_halo"

# Order values per segment.  A segment holds at most this many rows (about 260
# thousand), which bounds the rows any single window task must sort however
# skewed the keys; the edge table of one series then holds at most
# 2 * max(before, after) rows per 260 thousand rows of the series.
DEFAULT_WIDTH = 1 << 18


@dataclass
class Segmented:
    """A DataFrame with segment and halo columns, plus how to window over it."""

    df: DataFrame
    keys: list[str]
    order_col: str
    segmented: bool

    def window(self) -> WindowSpec:
        parts = [*self.keys, SEG] if self.segmented else list(self.keys)
        return Window.partitionBy(*parts).orderBy(F.col(self.order_col))


def _segment_of(order_col: str, width: float | str) -> Column:
    if isinstance(width, str):
        return F.col(width).cast("long")
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def segment_series(df: DataFrame, keys: Sequence[str], order_col: str, *, before: int,
                   after: int, carry: Sequence[str], width: float | str | None = DEFAULT_WIDTH) -> Segmented:
    """Prepare ``df`` for row windows reaching ``before`` rows back and ``after`` ahead.

    ``carry`` lists the columns the window expressions read; only these travel in
    halo copies.  ``order_col`` must be an integral column, unique within a series.
    ``width=None`` keeps one window partition per series (for inputs known to be small).
    The order column may be fractional; segments are ``floor(order / width)``.  ``width`` may
    also name a column that numbers the segments in the order of ``order_col``.
    """
    keys = list(keys)
    if width is None:
        return Segmented(df.withColumn(HALO, F.lit(False)), keys, order_col, False)
    x = df.withColumn(SEG, _segment_of(order_col, width))
    depth = max(before, after)
    narrow = x.select(*dict.fromkeys([*keys, order_col, SEG, *carry]))
    in_seg = Window.partitionBy(*keys, SEG)

    def outermost(order: Column, head: Column, tail: Column) -> DataFrame:
        # A plain bound on the rank lets Spark drop all other rows before the shuffle.
        ranked = narrow.withColumn("_rn", F.row_number().over(in_seg.orderBy(order)))
        return ranked.where(F.col("_rn") <= depth).select(*narrow.columns, head.alias("_head"), tail.alias("_tail"))

    near = F.col("_rn")
    edges = (outermost(F.col(order_col).asc(), near <= after, F.lit(False))
             .unionByName(outermost(F.col(order_col).desc(), F.lit(False), near <= before))
             .groupBy(*narrow.columns).agg(F.max("_head").alias("_head"), F.max("_tail").alias("_tail")))
    # The edge table keeps, per segment, enough rows that its order equals the
    # series order around every segment boundary.
    along = Window.partitionBy(*keys).orderBy(order_col)
    empty = F.array().cast("array<long>")
    later = (F.collect_set(SEG).over(along.rowsBetween(1, before)) if before else empty)
    earlier = (F.collect_set(SEG).over(along.rowsBetween(-after, -1)) if after else empty)
    targets = F.array_union(F.when(F.col("_tail"), later).otherwise(empty),
                            F.when(F.col("_head"), earlier).otherwise(empty))
    halo = (edges
            .withColumn("_to", F.array_remove(targets, F.col(SEG)))
            .where(F.size("_to") > 0)
            .select(*keys, order_col, *carry, F.explode("_to").alias(SEG))
            .withColumn(HALO, F.lit(True)))
    full = x.withColumn(HALO, F.lit(False)).unionByName(halo, allowMissingColumns=True)
    return Segmented(full, keys, order_col, True)


def finish_series(df: DataFrame) -> DataFrame:
    """Drop halo copies and the helper columns after the window expressions are computed."""
    return df.where(~F.col(HALO)).drop(HALO, SEG)


def with_series_columns(df: DataFrame, keys: Sequence[str], order_col: str, *, before: int,
                        after: int, carry: Sequence[str], stages: Sequence[dict],
                        width: float | str | None = DEFAULT_WIDTH) -> DataFrame:
    """Add window columns in ``stages``; each stage maps names to ``f(window) -> Column``.

    Later stages may read columns of earlier ones (for example a rolling sum of a
    difference); all stages share one partitioning and sort.
    """
    seg = segment_series(df, keys, order_col, before=before, after=after, carry=carry,
                         width=width)
    w = seg.window()
    out = seg.df
    for stage in stages:
        out = out.select("*", *[fn(w).alias(name) for name, fn in stage.items()])
    return finish_series(out)


_COMBINE = {
    "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    "min": lambda a, b: F.least(a, b),
    "max": lambda a, b: F.greatest(a, b),
}
_AGG = {"sum": F.sum, "min": F.min, "max": F.max}


def with_running(df: DataFrame, keys: Sequence[str], order_col: str, *,
                 name: str | None = None, value=None, columns: dict | None = None,
                 fn: str = "sum", reverse: bool = False, inclusive: bool = True,
                 width: float | str | None = DEFAULT_WIDTH, tiebreak: str | None = None) -> DataFrame:
    """Add running ``fn`` (sum, min or max) columns along each series.

    Give one ``name``/``value`` pair or several in ``columns`` (name to value
    expression); all share one scan.  With ``reverse`` the scan runs from the
    end of the series (a suffix aggregate); ``inclusive=False`` leaves the
    current row out.  The scan is two-level: a window inside each segment, plus
    the aggregate of all earlier segments taken from a per-segment table (one
    row per segment) with a window over segments.  No task holds more than one
    segment of a series; ``width`` is that of :func:`segment_series`.  ``tiebreak`` orders rows with equal order values.
    """
    from failcast.operators.joins import join_small

    cols = dict(columns or {})
    if name is not None:
        cols[name] = value
    keys = list(keys)
    agg = _AGG[fn]
    order = [F.col(order_col).desc() if reverse else F.col(order_col).asc()]
    if tiebreak:
        order.append(F.col(tiebreak).desc() if reverse else F.col(tiebreak).asc())
    upto = 0 if inclusive else -1
    if width is None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
        return df.select("*", *[agg(v).over(w).alias(n) for n, v in cols.items()])
    x = df.withColumn(SEG, _segment_of(order_col, width))
    w_in = Window.partitionBy(*keys, SEG).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    local = x.select("*", *[agg(v).over(w_in).alias(f"_l_{n}") for n, v in cols.items()])
    seg_order = F.col(SEG).desc() if reverse else F.col(SEG).asc()
    per_seg = x.groupBy(*keys, SEG).agg(*[agg(v).alias(f"_s_{n}") for n, v in cols.items()])
    ws = Window.partitionBy(*keys).orderBy(seg_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_seg.select(*keys, SEG, *[agg(f"_s_{n}").over(ws).alias(f"_c_{n}") for n in cols])
    joined = join_small(local, carry, [*keys, SEG], "left")
    out = joined.select(*[c for c in df.columns],
                        *[_COMBINE[fn](F.col(f"_l_{n}"), F.col(f"_c_{n}")).alias(n) for n in cols])
    return out


def with_position(df: DataFrame, keys: Sequence[str], order_col: str, *, name: str = "_pos",
                  width: float | str | None = DEFAULT_WIDTH, tiebreak: str | None = None) -> DataFrame:
    """Add the 0-based row position of each row within its series."""
    out = with_running(df, keys, order_col, name=name, value=F.lit(1).cast("long"), fn="sum",
                       inclusive=False, width=width, tiebreak=tiebreak)
    return out.withColumn(name, F.col(name).cast("long"))


def rank_descending(df: DataFrame, value: str, out: str, *, width: float = 1.0 / 4096,
                    keys: Sequence[str] = ()) -> DataFrame:
    """Add ``out`` = 1 + the number of rows (per ``keys``) with a strictly larger ``value``.

    Equal values share a rank (SQL ``rank`` over a descending order); a NULL value
    gets a NULL rank.  Rows are first reduced to one per distinct value with its
    count, and the counts above each value come from a two-level running sum over
    value ranges of ``width``, so no single task ranks the whole table.
    """
    from failcast.operators.joins import join_small

    keys = list(keys)
    counts = (df.where(F.col(value).isNotNull()).groupBy(*keys, value)
              .agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_neg", -F.col(value).cast("double")))
    above = with_running(counts, keys, "_neg", name="_above", value=F.col("_c"), fn="sum",
                         inclusive=False, width=width)
    ranks = above.select(*keys, value, (F.lit(1) + F.coalesce(F.col("_above"), F.lit(0)))
                         .cast("int").alias(out))
    return join_small(df, ranks, [*keys, value], "left")
