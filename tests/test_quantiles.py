"""Exact quantiles match NumPy's linear interpolation, whatever the distribution of the values."""

import re

import numpy as np
import pytest

from failcast.operators import quantiles
from failcast.operators.quantiles import approx_quantile, exact_quantile


def _data(seed, n):
    rng = np.random.default_rng(seed)
    g = rng.choice(["a", "b", "b", "b", "c"], size=n)
    v = np.round(rng.normal(50, 20, size=n), 1)          # rounding gives many ties
    v[rng.random(n) < 0.05] = np.nan
    return [(str(a), None if np.isnan(b) else float(b)) for a, b in zip(g, v)]


@pytest.mark.parametrize("q", [0.0, 0.85, 1.0])
def test_exact_quantile_matches_numpy(spark, q):
    rows = _data(3, 3000)
    df = spark.createDataFrame(rows, "g string, v double")
    res = exact_quantile(df, ["g"], "v", q, out="x")
    got = {r["g"]: (r["n"], r["x"]) for r in res.collect()}
    for g in "abc":
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g][0] == len(vals)
        assert got[g][1] == pytest.approx(np.quantile(vals, q), rel=1e-12, abs=1e-12)


def test_global_and_rank(spark):
    rows = _data(5, 1000)
    df = spark.createDataFrame(rows, "g string, v double")
    vals = np.sort([v for _, v in rows if v is not None])
    med = exact_quantile(df, [], "v", 0.5, out="m").collect()[0]
    assert med["m"] == pytest.approx(np.median(vals))
    kth = exact_quantile(df, [], "v", 17.0, out="k", by_rank=True).collect()[0]
    assert kth["k"] == vals[16]


def test_approx_rank_error(spark):
    rows = _data(7, 5000)
    df = spark.createDataFrame(rows, "g string, v double")
    r = approx_quantile(df, [], "v", 0.85, out="t").collect()[0]
    vals = np.array([v for _, v in rows if v is not None])
    rank = (vals <= r["t"]).sum()
    assert abs(rank - 0.85 * len(vals)) <= 0.01 * len(vals)


def test_value_repeated_in_most_rows(spark):
    """One value holds most rows, and the rest are all distinct."""
    vals = [7.5] * 5000 + [i / 8 for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    for q in (0.05, 0.5, 0.85, 0.999):
        got = exact_quantile(df, [], "v", q, out="x").collect()[0]
        assert (got["n"], got["x"]) == (len(vals), pytest.approx(np.quantile(vals, q), rel=1e-12))
    assert exact_quantile(df.limit(0), [], "v", 0.5).collect() == []
