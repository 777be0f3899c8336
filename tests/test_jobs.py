"""Batch jobs write what the queries return."""

from pyspark.sql import types as T

from failcast.plans import jobs, readings, scoring
from failcast.sources.outputs import read_published


def test_curate_writes_table_and_report(spark, small_dir, tmp_path):
    out = str(tmp_path / "curated")
    jobs.curate(spark, small_dir, out)
    curated = spark.read.parquet(f"{out}/curated_readings")
    assert curated.count() == readings.clean_readings(spark, small_dir).count()
    assert curated.select("reading_id").distinct().count() == curated.count()
    report = spark.read.parquet(f"{out}/reading_quality_report")
    assert report.count() == readings.reading_quality_report(spark, small_dir).count()


def test_feature_job_keeps_every_input_column(spark, small_dir, tmp_path):
    out = str(tmp_path / "features")
    jobs.feature_table(spark, small_dir, out)
    cols = set(spark.read.parquet(out).columns)
    raw = set(readings.raw_readings(spark, small_dir).columns)
    assert raw <= cols and {"Verge_of_failing", "N_equip_feats_abv_85_pct", "FLAG_vib_z"} <= cols


def test_scoring_job_replaces_predictions(spark, small_dir, tmp_path):
    out = str(tmp_path / "predictions")
    schema = readings.raw_readings(spark, small_dir).schema.add("PRED", T.IntegerType())
    for _ in range(2):
        jobs.score(spark, small_dir, out)
        found = read_published(spark, out, schema)
        want = scoring.score_readings(spark, small_dir).select("reading_id", "PRED")
        assert found.select("reading_id", "PRED").exceptAll(want).count() == 0
        assert found.count() == want.count()
