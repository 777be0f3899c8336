"""Scoring files as they arrive, and publishing results that stay readable."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from failcast.plans import arrivals, scoring, workbooks
from failcast.sources.outputs import publish, read_published
from failcast.sources.tables import read_table


def test_a_stopped_write_leaves_earlier_results(spark, tmp_path):
    root = str(tmp_path / "out")
    rows = spark.createDataFrame([("mon", 1), ("mon", 2), ("tue", 3)], "day string, x long")

    def current():
        return sorted(tuple(r) for r in read_published(spark, root, rows.schema).collect())

    publish(rows, root, rows.select("day"))
    assert current() == [("mon", 1), ("mon", 2), ("tue", 3)]
    broken = rows.withColumn("x", F.when(F.col("x") == 3, F.raise_error(F.lit("stopped"))).otherwise(F.lit(9)).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        publish(broken, root, rows.select("day"))
    assert current() == [("mon", 1), ("mon", 2), ("tue", 3)]
    # A repeated run replaces its own rows, also by none.
    publish(rows.where("x = 2"), root, rows.select("day").where("day = 'mon'"))
    assert current() == [("mon", 2), ("tue", 3)]
    publish(rows.limit(0), root, rows.select("day").where("day = 'tue'"))
    assert current() == [("mon", 2)]


def test_results_replaced_as_a_whole(spark, tmp_path):
    root = str(tmp_path / "out")
    for n in (3, 2, 0):
        publish(spark.range(n), root)
        assert read_published(spark, root, spark.range(0).schema).count() == n


def test_run_of_an_arrival(spark):
    # The runs are at 10:00 UTC.
    times = ["2026-03-01 09:59:59", "2026-03-01 10:00:00", "2026-03-01 10:00:00.000001", "2026-03-02 02:30:00"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp").alias("t"))
    assert [r[0].day for r in rows.select(arrivals.run_date("t")).collect()] == [1, 1, 2, 2]


def test_each_day_is_scored_for_itself(spark, small_dir, tmp_path):
    files = read_table(spark, small_dir, "workbooks").orderBy("path").collect()
    days = [datetime.datetime(2026, 3, 1 + i % 2, 12, tzinfo=datetime.timezone.utc) for i in range(len(files))]
    for file, day in zip(files, days):
        path = tmp_path / "files" / file.path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file.content)
        os.utime(path, (day.timestamp(), day.timestamp()))
    model = scoring.saved_model(spark, small_dir)
    ingested = workbooks.ingest_workbooks(spark, small_dir)
    out = str(tmp_path / "out")
    for day in (1, 2, 2):
        date = datetime.date(2026, 3, day + 1)
        found = arrivals.score_folder(spark, str(tmp_path / "files"), model, out, date)
        own = [f.path for f, d in zip(files, days) if d.day == day]
        want = workbooks.score_ingested(ingested.where(F.col("path").isin(own)), model)
        columns = ["path", "row_number", "Sum_of_variables_MA", "Diff_Median_Sum_of_variables",
                   "Diff_Median_Sum_of_variables_Preset", "PRED"]
        got = found.where(F.col("run_date") == F.lit(date)).select(*columns).collect()
        assert sorted(got, key=lambda r: r[:2]) == sorted(want.select(*columns).collect(), key=lambda r: r[:2]) and got
    assert found.count() == ingested.count()
    assert "temp_c" in found.columns and "FLAG_vib_z" in found.columns
