"""Segmented windows and two-level scans equal the plain single-partition versions."""

import random

import pytest
from pyspark.sql import functions as F

from failcast.operators import features
from failcast.operators.series import segment_series, with_position, with_running


def _table(seed, n=120):
    rnd = random.Random(seed)
    rows, cyc = [], {}
    for i in range(n):
        u = rnd.choice([1, 2, 2, 2, 3])        # unit 2 dominates, like a hot key
        cyc[u] = cyc.get(u, 0) + rnd.choice([1, 1, 1, 2, 5, 17])   # gaps in the order
        rows.append((i, u, cyc[u], rnd.choice([None, rnd.uniform(0, 100)]),
                     rnd.choice([True, False, False, None])))
    return rows


SCHEMA = "reading_id long, unit_id long, cycle long, Sum_of_variables double, fail boolean"


def _rows(df, cols):
    return sorted(tuple(None if v is None else (round(v, 9) if isinstance(v, float) else v)
                        for v in r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("seed,width", [(1, 1), (3, 3), (5, 16)])
def test_segmented_features_equal_plain(spark, seed, width):
    df = spark.createDataFrame(_table(seed), SCHEMA).withColumn(
        "Sum_of_variables", F.coalesce("Sum_of_variables", F.lit(0.0)))
    cols = ["reading_id", "next_fail", "Verge_of_failing", "Diff_Sum_of_variables",
            "Diff_acum_Sum_of_variables", "Sum_of_variables_MA", "Sum_of_variables_std"]
    plain = features.with_series_features(df, ["unit_id"], "cycle", width=None)
    seg = features.with_series_features(df, ["unit_id"], "cycle", width=width)
    assert _rows(plain, cols) == _rows(seg, cols)


@pytest.mark.parametrize("width", [2, 10])
def test_running_scans_equal_plain(spark, width):
    df = spark.createDataFrame(_table(9), SCHEMA)
    for kw in [dict(fn="min", reverse=True, inclusive=False), dict(fn="sum", inclusive=True),
               dict(fn="max", inclusive=False)]:
        val = F.col("reading_id") if kw["fn"] != "sum" else F.lit(1)
        a = with_running(df, ["unit_id"], "cycle", name="r", value=val, width=None, **kw)
        b = with_running(df, ["unit_id"], "cycle", name="r", value=val, width=width, **kw)
        a_rows = _rows(a, ["reading_id", "r"])
        b_rows = _rows(b, ["reading_id", "r"])
        if kw["fn"] == "sum":
            b_rows = [(i, 0 if r is None else r) for i, r in b_rows]
            a_rows = [(i, 0 if r is None else r) for i, r in a_rows]
        assert a_rows == b_rows, kw
    pos = with_position(df, ["unit_id"], "cycle", width=width)
    for u in (1, 2, 3):
        got = sorted(r["_pos"] for r in pos.where(F.col("unit_id") == u).collect())
        assert got == list(range(len(got)))


def test_result_independent_of_partitioning(spark):
    df = spark.createDataFrame(_table(11), SCHEMA).withColumn(
        "Sum_of_variables", F.coalesce("Sum_of_variables", F.lit(0.0)))
    cols = ["reading_id", "Verge_of_failing", "Sum_of_variables_MA", "Diff_acum_Sum_of_variables"]
    a = features.with_series_features(df.repartition(1), ["unit_id"], "cycle", width=4)
    b = features.with_series_features(df.repartition(7, "reading_id"), ["unit_id"], "cycle", width=4)
    assert _rows(a, cols) == _rows(b, cols)


def test_rank_descending_equals_sql_rank(spark):
    from pyspark.sql import Window

    from failcast.operators.series import rank_descending

    rnd = random.Random(4)
    rows = [(i, rnd.choice([None, 0.0, 0.25, 0.5, 0.5, 1.0, rnd.random()])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, share double")
    got = {r["id"]: r["rk"] for r in rank_descending(df, "share", "rk", width=0.1).collect()}
    w = Window.orderBy(F.col("share").desc())
    want = {r["id"]: (r["rk"] if r["share"] is not None else None)
            for r in df.select("id", "share", F.rank().over(w).alias("rk")).collect()}
    assert got == want


def test_a_long_series_is_cut_into_parts_that_one_task_can_sort(spark):
    rows = spark.range(1 << 20).withColumnRenamed("id", "cycle")
    parts = segment_series(rows, [], "cycle", before=4, after=1, carry=[]).df.groupBy("_seg").count().collect()
    assert sum(r["count"] for r in parts) == (1 << 20) + 5 * (len(parts) - 1)
    assert max(r["count"] for r in parts) < 300_000
