"""The replayed watchlists against the daily job run on the rows known at that time."""

import datetime

import pytest
from pyspark.sql import functions as F

from failcast import schemas
from failcast.operators import cleaning
from failcast.plans import replay, scoring
from failcast.plans.readings import raw_readings


def test_run_dates(spark):
    moments = {"2026-01-05 09:59:59": 5, "2026-01-05 10:00:00": 5, "2026-01-05 10:00:00.000001": 6, "2026-01-05 02:00:00": 5}
    rows = spark.createDataFrame([(m,) for m in moments], "m string").select("m", F.to_timestamp("m").alias("at"))
    got = {r.m: r.day.day for r in rows.select("m", replay.run_dates("at").alias("day")).collect()}
    assert got == moments


def test_later_loads_replace_and_never_lower_what_is_known(spark):
    day = [datetime.date(2026, 1, d) for d in range(1, 5)]
    rows = [(1, day[0], c, day[0], c, c) for c in range(1, 7)]
    rows += [(1, day[1], 5, day[1], 50, 50), (1, day[1], 5, day[1], 50, 50), (1, day[1], 2, day[1], 20, 20)]  # re-measured, twice loaded
    rows += [(1, day[3], 7, day[3], 70, 7), (1, day[3], 7, day[3], 71, 7), (2, day[2], 1, day[2], 90, 9)]
    loaded = spark.createDataFrame(rows, "unit_id long, run_date date, cycle long, ingested_at date, reading_id long, total long")
    got = {(r.unit_id, r.run_date.day): (r.next_date and r.next_date.day, [x.reading_id for x in r.known])
           for r in replay.known_readings(loaded).collect()}
    assert got == {(1, 1): (2, [6, 5, 4, 3]), (1, 2): (4, [6, 50, 4, 3]), (1, 4): (None, [71, 6, 50, 4]), (2, 3): (None, [90])}


def test_watchlists_equal_a_run_on_what_was_known(spark, small_dir):
    model = scoring.saved_model(spark, small_dir, with_medians=True)
    history = {}
    for r in replay.daily_watchlist_history(spark, small_dir).collect():
        assert (r.run_date, r.unit_id) not in [(d, u) for d, x in history.items() for u in x]
        history.setdefault(r.run_date, {})[r.unit_id] = (r.reading_id, r.prob_pos)
    days = sorted(history)
    quiet = next(d for d in (days[0] + datetime.timedelta(n) for n in range(200)) if d not in history)
    for day in (days[0], days[len(days) // 2], days[-1], quiet):
        known = raw_readings(spark, small_dir).where(F.col("ingested_at") <= F.lit(f"{day} 10:00:00").cast("timestamp"))
        scored = scoring.scored_features(cleaning.clean_readings(known), model, saved_medians=True)
        latest = scored.groupBy("unit_id").agg(F.max_by(F.struct("reading_id", "PRED", "prob_pos"), "cycle").alias("x"))
        want = {r.unit_id: (r.x.reading_id, pytest.approx(r.x.prob_pos)) for r in latest.where("x.PRED = 1").collect()}
        assert history.get(day, {}) == want


def test_replay_accepts_no_readings(spark, small_dir, tmp_path):
    for name in ("model_terms", "model_medians"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([], schemas.TABLES["readings"]).write.parquet(f"{tmp_path}/readings.parquet")
    assert replay.daily_watchlist_history(spark, str(tmp_path)).collect() == []
