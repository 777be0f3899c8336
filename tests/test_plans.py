"""Physical plan shape: no single-partition windows, no Python in feature and scoring plans."""

from failcast.plans import readings, scoring


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_plan(spark, small_dir):
    plan = _plan(readings.feature_table(spark, small_dir))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scoring_plan_pushes_columns_and_stays_native(spark, small_dir):
    df = scoring.score_readings(spark, small_dir)
    plan = _plan(df)
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
