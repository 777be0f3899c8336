"""The curation stream loses and doubles nothing, wherever a run stops."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from failcast import schemas
from failcast.streaming import curation
from failcast.streaming.curation import CurationStream, Derived, read_current

START = datetime(2026, 1, 1)


def land(spark, folder, name, rows):
    """One file of made-up readings: (reading_id, unit_id, cycle, temp_c)."""
    made = [(i, unit, cycle, START + timedelta(minutes=cycle), 1, 1, float(temp), START + timedelta(days=i))
            for i, unit, cycle, temp in rows]
    df = spark.createDataFrame(made, "reading_id long, unit_id long, cycle long, read_at timestamp, preset_1 int, "
                                     "preset_2 int, temp_c double, ingested_at timestamp")
    typed = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
             for f in schemas.READINGS]
    df.select(typed).coalesce(1).write.parquet(f"{folder}/{name}")


def hot(curated):
    return curated.where("temp_c >= 100").select("reading_id", "unit_id", "cycle")


@pytest.fixture
def stream(tmp_path):
    base = str(tmp_path)
    return CurationStream(f"{base}/landing", f"{base}/table", f"{base}/checkpoint", buckets=2, files_per_batch=1,
                          derived=[Derived("hot", f"{base}/hot", hot)])


def run(spark, stream):
    query = stream.start(spark)
    query.awaitTermination()


def ids(spark, path):
    return sorted(r.reading_id for r in read_current(spark, path).collect())


def test_alert_is_withdrawn_when_its_bucket_has_none_left(spark, stream):
    land(spark, stream.landing, "a", [(1, 1, 1, 120), (2, 2, 1, 50)])
    run(spark, stream)
    assert ids(spark, stream.derived[0].path) == [1]
    land(spark, stream.landing, "b", [(3, 1, 1, 20), (4, 1, 2, 30)])  # measured again
    run(spark, stream)
    assert ids(spark, stream.table) == [2, 3, 4]
    assert ids(spark, stream.derived[0].path) == []


@pytest.mark.parametrize("first", [True, False])
@pytest.mark.parametrize("stop", ["while staging", "while replacing"])
def test_run_that_stops_within_a_batch(spark, stream, monkeypatch, first, stop):
    land(spark, stream.landing, "a", [(1, 1, 1, 120), (2, 2, 1, 50), (9, 3, 1, 50)])
    if not first:
        run(spark, stream)
        land(spark, stream.landing, "b", [(10, 1, 2, 130), (11, 2, 2, 10)])
    replace = CurationStream._replace

    def stopped(self, spark_, staged, path):
        if stop == "while replacing":  # one bucket of the two is in place, and the other one is empty
            replace(self, spark_, staged.withColumn("reading_id", F.when(F.col(curation.BUCKET) == 0, F.col("reading_id"))), path)
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(CurationStream, "_stage" if stop == "while staging" else "_replace", stopped)
        with pytest.raises(Exception, match="stopped"):
            run(spark, stream)
    run(spark, stream)
    assert ids(spark, stream.table) == ([1, 2, 9] if first else [1, 2, 9, 10, 11])
    assert ids(spark, stream.derived[0].path) == ([1] if first else [1, 10])
