"""Repairs, alarms and work lists against plain loops, on made-up rows and on the small tables."""

from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from failcast import schemas
from failcast.operators import repairs
from failcast.plans import maintenance, readings, scoring
from failcast.sources.tables import read_table

START = datetime(2026, 3, 1)


def at(hours):
    return None if hours is None else START + timedelta(hours=hours)


def repair_rows(spark, *rows):
    """Repairs given as (unit, start, end) in hours."""
    return spark.createDataFrame([(i, u, at(a), at(b), None) for i, (u, a, b) in enumerate(rows)], schemas.REPAIRS)


def unit_rows(spark, *rows):
    return spark.createDataFrame([(u, site, model, str(u), None, at(retired)) for u, site, model, retired in rows],
                                 schemas.UNITS)


def test_reliability_of_made_up_units(spark):
    # Readings every hour; unit 1 fails at hours 3-4 (within a repair) and 8, unit 2 at hour 0, unit 3 is not registered.
    fails = {(1, 3), (1, 4), (1, 8), (2, 0)}
    clean = spark.createDataFrame([(u, h, at(h), (u, h) in fails) for u in (1, 2, 3) for h in range(11)],
                                  "unit_id long, cycle long, read_at timestamp, fail boolean")
    fixed = repair_rows(spark, (1, 2, 5), (1, 2, 5), (1, 4, 6), (1, 6, 7), (1, 8.5, 8.5), (1, 9, 8), (1, -5, -1), (2, 9, None),
                        (9, 1, 2))
    units = unit_rows(spark, (1, "a", "X", None), (2, "a", "X", None), (9, "a", "Y", None))
    found = {r.equipment_model: r for r in repairs.reliability(clean, units, fixed).collect()}
    assert set(found) == {"X", None}
    x, rest = found["X"], found[None]
    assert (x.n_units, x.n_failures, x.n_repairs, x.up_hours, x.down_hours) == (2, 2, 2, 14.0, 6.0)
    assert (x.mtbf_hours, x.mttr_hours, x.availability) == (7.0, 3.0, 0.7)
    assert (rest.n_units, rest.n_failures, rest.n_repairs, rest.up_hours, rest.mtbf_hours, rest.mttr_hours,
            rest.availability) == (1, 0, 0, 10.0, None, None, 1.0)


def test_outcomes_of_made_up_alarms(spark):
    # One letter per hourly reading: w warns, f fails, F fails with a warning, ? is unknown, . is quiet.
    units = {1: ".ww.wF", 2: "ww", 3: "w?w.", 4: "ww.", 5: "fF"}
    scored = spark.createDataFrame(
        [(u, 10 * i, at(i), c in "fF", None if c == "?" else int(c in "wF")) for u, cs in units.items() for i, c in enumerate(cs)],
        "unit_id long, cycle long, read_at timestamp, fail boolean, PRED int")
    # Unit 1: at the alarm itself, entered twice; unit 3: when the next reading came; unit 4: before the alarm.
    fixed = repair_rows(spark, (1, 1, None), (1, 1, None), (1, 2.5, 3), (3, 1, 2), (4, -1, 5), (2, 7, 8))
    got = {(r.unit_id, r.start_cycle): (r.alarmed_at, r.n_readings, r.repaired_at, r.outcome)
           for r in repairs.alarm_outcomes(scored, fixed).collect()}
    assert got == {(1, 10): (at(1), 2, at(1), "repaired"), (1, 40): (at(4), 1, None, "failed"),
                   (2, 0): (at(0), 2, at(7), "repaired"), (3, 0): (at(0), 1, None, "false_alarm"),
                   (3, 20): (at(2), 1, None, "false_alarm"), (4, 0): (at(0), 2, None, "false_alarm")}
    still_open = repairs.alarm_outcomes(scored.where("unit_id = 2"), fixed.limit(0)).collect()
    assert [(r.repaired_at, r.outcome) for r in still_open] == [(None, "open")]


def test_work_list_of_made_up_units(spark):
    flagged = spark.createDataFrame([(u, 100 + u, at(10), p, "x") for u, p in enumerate([.9, .8, .8, .7, .6, .95, .5, .4])],
                                    "unit_id long, reading_id long, read_at timestamp, prob_pos double, reason string")
    units = unit_rows(spark, (0, " sp_1", "X", None), (1, "SP-1", "X", 11), (2, "sp-1 ", "Y", None), (3, "SP-1", "X", None),
                      (4, "SP-1", "X", 10), (5, "SP-1", "X", None))  # 6 and 7 are not registered
    fixed = repair_rows(spark, (0, 1, 2), (0, 3, 4), (0, 3, 4), (5, 1, 11), (3, 2, 10))
    got = [(r.site, r.priority, r.unit_id, r.last_repaired_at) for r in repairs.work_list(flagged, units, fixed).collect()]
    assert sorted(got, key=lambda r: r[2]) == [
        ("SP-1", 1, 0, at(4)), ("SP-1", 2, 1, None), ("SP-1", 2, 2, None), ("SP-1", 4, 3, at(10)), (None, 1, 6, None),
        (None, 2, 7, None)]


@pytest.fixture(scope="module")
def history(spark, small_dir):
    """Scored readings per unit in order, and repairs per unit."""
    clean = readings.clean_readings(spark, small_dir).select("reading_id", "read_at", "fail")
    rows = scoring.score_readings(spark, small_dir).join(clean, "reading_id").toPandas().sort_values(["unit_id", "cycle"])
    fixed = read_table(spark, small_dir, "repairs").toPandas()
    return rows, {u: list(g.itertuples()) for u, g in fixed.groupby("unit_id")}


def test_alarms_on_the_tables(spark, small_dir, history):
    rows, fixed = history
    want = {}
    for unit, group in rows.groupby("unit_id"):
        group, i = list(group.itertuples()), 0
        while i < len(group):
            j = i
            while j < len(group) and group[j].PRED == 1 and group[j].fail is not True:
                j += 1
            if j > i:
                after = group[j] if j < len(group) else None
                starts = [r.started_at for r in fixed.get(unit, []) if r.started_at >= group[i].read_at
                          and (after is None or r.started_at < after.read_at)]
                outcome = ("repaired" if starts else "open" if after is None else
                           "failed" if after.fail is True else "false_alarm")
                want[unit, group[i].cycle] = (j - i, min(starts, default=None), outcome)
            i = max(j, i + 1)
    found = maintenance.alarm_outcomes(spark, small_dir).toPandas()
    got = {(r.unit_id, r.start_cycle): (r.n_readings, None if pd.isna(r.repaired_at) else r.repaired_at, r.outcome)
           for r in found.itertuples()}
    assert got == want and len(found) == len(want) > 10


def test_work_list_on_the_tables(spark, small_dir, history):
    rows, fixed = history
    model = scoring.saved_model(spark, small_dir)
    latest = {r["unit_id"]: r for r in rows.to_dict("records")}
    listed = scoring.failure_watchlist(spark, small_dir).collect()
    retired = {r.unit_id: r.retired_at for r in read_table(spark, small_dir, "units").collect()}
    want = {}
    for r in listed:
        busy = any(pd.isna(x.ended_at) or x.ended_at > r.read_at for x in fixed.get(r.unit_id, []))
        if not busy and not (retired.get(r.unit_id) and retired[r.unit_id] <= r.read_at):
            parts = [w * (latest[r.unit_id][c] - m) / s
                     for c, w, m, s in zip(schemas.MODEL_INPUTS, model.weights, model.centers, model.scales)]
            want[r.unit_id] = (r.reading_id, schemas.MODEL_INPUTS[parts.index(max(parts))])
    found = maintenance.site_work_list(spark, small_dir)
    assert {r.unit_id: (r.reading_id, r.reason) for r in found.collect()} == want and want
    assert found.where(F.col("priority") == 1).select("site").distinct().count() == found.select("site").distinct().count()


def test_hours_add_up_on_the_tables(spark, small_dir, history):
    rows, _ = history
    found = maintenance.reliability_by_equipment_model(spark, small_dir).toPandas()
    spans = rows.groupby("unit_id")["read_at"].agg(lambda t: (t.max() - t.min()).total_seconds() / 3600)
    assert found["n_units"].sum() == len(spans)
    assert (found["up_hours"] + found["down_hours"]).sum() == pytest.approx(spans.sum())
