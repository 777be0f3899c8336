"""The hand-computed six-row feature example."""

import math

import pytest
from pyspark.sql import functions as F

from failcast.operators import features

ROWS = [
    (1, 1, 1, 10.0, 20.0, False),
    (2, 1, 1, 20.0, 20.0, False),
    (3, 1, 2, 30.0, 60.0, True),
    (4, 1, 2, 40.0, None, False),
    (5, 1, 1, 50.0, 10.0, False),
    (6, None, 1, 60.0, 40.0, True),
]
SCHEMA = "seq bigint, preset_1 int, preset_2 int, s1 double, s2 double, fail boolean"
# seq: label, sum, diff, diff-sum, mean, std, P8, P9, max, row std, flags
EXPECTED = {
    1: (0, 30, None, None, None, None, -20, -10, 20, 5, 0),
    2: (1, 40, 10, None, 35, 7.071068, -10, 0, 20, 0, 0),
    3: (1, 90, 50, 60, 53.333333, 32.145503, 40, 25, 60, 15, 1),
    4: (0, 40, -50, 10, 50, 28.867513, -10, -25, 40, 0, 0),
    5: (1, 60, 20, 30, 57.5, 25.166115, 10, 20, 50, 20, 0),
    6: (1, 100, 40, 60, 72.5, 30.550505, 50, None, 60, 10, 1),
}
COLS = ["Verge_of_failing", "Sum_of_variables", "Diff_Sum_of_variables",
        "Diff_acum_Sum_of_variables", "Sum_of_variables_MA", "Sum_of_variables_std",
        "Diff_Median_Sum_of_variables", "Diff_Median_Sum_of_variables_Preset",
        "Max_value_among_feat", "Std_equip_features", "N_equip_feats_abv_85_pct"]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


@pytest.mark.parametrize("width", [None, 2, 1 << 18])
def test_golden_features(spark, width):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = features.build_features(df, [], "seq", sensors=["s1", "s2"], width=width)
    got = {r["seq"]: r for r in out.collect()}
    for seq, exp in EXPECTED.items():
        for c, e in zip(COLS, exp):
            assert _close(got[seq][c], e), (seq, c, got[seq][c], e)
        assert got[seq]["Median_Sum_of_variables"] == 50.0


def test_golden_statistics(spark):
    df = features.with_row_features(spark.createDataFrame(ROWS, SCHEMA), ["s1", "s2"])
    th, med, meds = features.feature_statistics(df, ["s1", "s2"])
    assert th == {"s1": 52.5, "s2": 48.0}
    assert med == 50.0
    got = {(r["preset_1"], r["preset_2"]): r["median"] for r in meds.collect()}
    assert got == {(1, 1): 40.0, (1, 2): 65.0}


def test_single_row_and_empty_sensors(spark):
    df = spark.createDataFrame([(1, 1, 1, None, None, False)], SCHEMA)
    out = features.build_features(df, [], "seq", sensors=["s1", "s2"]).collect()[0]
    assert out["Sum_of_variables"] == 0.0
    assert out["Max_value_among_feat"] is None and out["Std_equip_features"] is None
    assert out["N_equip_feats_abv_85_pct"] == 0
    assert out["Sum_of_variables_MA"] is None and out["Verge_of_failing"] is None
    m = features.model_input_matrix(
        features.build_features(df, [], "seq", sensors=["s1", "s2"]).withColumnRenamed("seq", "reading_id"))
    r = m.collect()[0]
    assert r["Sum_of_variables_MA"] == -1.0 and r["Sum_of_variables_std"] == -1.0
    assert r["eligible"] is False


def test_constant_sensor_flags_every_row(spark):
    rows = [(i, 1, 1, 5.0, float(i), False) for i in range(1, 6)]
    df = features.with_row_features(spark.createDataFrame(rows, SCHEMA), ["s1", "s2"])
    th, _, _ = features.feature_statistics(df, ["s1", "s2"])
    flagged = features.with_flags(df, th, ["s1", "s2"])
    assert flagged.where(F.col("FLAG_s1")).count() == 5
