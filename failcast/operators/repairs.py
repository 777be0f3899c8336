"""Readings beside repairs: down time, failures outside repairs, and what became of alarms.

A repair of a unit lasts from ``started_at`` up to, not including, ``ended_at``; without
an end it never ends.  Repairs entered twice, overlapping or touching count as one.

Repairs and moments of a unit are compared with running minima and maxima over both in
order of time, never pair by pair, so a unit with very many of either costs no more
than a sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failcast.functions.columns import normalize_site, ratio
from failcast.operators.history import failure_episodes
from failcast.operators.series import DEFAULT_WIDTH, rank_descending, with_running

# Time per segment of a unit's history, in microseconds: 90 days.
SPAN = 90 * 86_400 * 1_000_000
HOUR = 3_600 * 1_000_000
NEVER = "9999-12-31 00:00:00"


def _end() -> Column:
    return F.coalesce("ended_at", F.lit(NEVER).cast("timestamp"))


def with_repairs(rows: DataFrame, at: str, repairs: DataFrame, value: Column, name: str, *, later: bool) -> DataFrame:
    """Add ``name``: the largest ``value`` of the unit's repairs that started up to time ``at``.

    With ``later``, the smallest ``value`` of those that started at that time or after it.
    NULL where there is no such repair.
    """
    # At equal times the repair takes its turn first, in either direction.
    own, other = F.lit(int(not later)), F.lit(int(later))
    events = repairs.select("unit_id", F.unix_micros("started_at").alias("_at"), value.alias("_value"), other.alias("_turn"))
    both = rows.withColumn("_at", F.unix_micros(at)).withColumn("_turn", own).unionByName(events, allowMissingColumns=True)
    found = with_running(both, ["unit_id"], "_at", name=name, value=F.col("_value"), fn="min" if later else "max",
                         reverse=later, width=SPAN, tiebreak="_turn")
    return found.where(F.col("_turn") == own).drop("_at", "_value", "_turn")


def down_time(observed: DataFrame, repairs: DataFrame) -> DataFrame:
    """Per unit with down time: its length in microseconds and its number of unbroken stretches.

    ``observed`` holds ``first_read_at`` and ``last_read_at`` per unit; only time between them counts.
    """
    inside = (repairs.where(_end() > F.col("started_at")).join(observed, "unit_id")
              .select("unit_id", F.unix_micros(F.greatest("started_at", "first_read_at")).alias("_from"),
                      F.unix_micros(F.least(_end(), F.col("last_read_at"))).alias("_to"))
              .where("_from < _to"))
    known = with_running(inside, ["unit_id"], "_from", name="_covered", value=F.col("_to"), fn="max",
                         inclusive=False, width=SPAN)
    fresh = F.col("_to") - F.greatest("_from", "_covered")
    return known.groupBy("unit_id").agg(
        F.sum(F.greatest(fresh, F.lit(0))).alias("down"),
        F.count_if(F.col("_covered").isNull() | (F.col("_from") > F.col("_covered"))).alias("n_repairs"))


def reliability(clean: DataFrame, units: DataFrame, repairs: DataFrame, *, width: int | None = DEFAULT_WIDTH) -> DataFrame:
    """Per equipment model: time between failures, time to repair and availability.

    A failure is an episode of failing readings that does not start within a repair.
    Units that are not registered form one row without a model.
    """
    observed = clean.groupBy("unit_id").agg(F.min("read_at").alias("first_read_at"), F.max("read_at").alias("last_read_at"))
    lasting = repairs.where(_end() > F.col("started_at")).withColumn("ended_at", _end())
    episodes = with_repairs(failure_episodes(clean, width=width).select("unit_id", "started_at"), "started_at",
                            lasting, F.col("ended_at"), "_until", later=False)
    failures = (episodes.where(F.col("_until").isNull() | (F.col("_until") <= F.col("started_at")))
                .groupBy("unit_id").agg(F.count("*").alias("n_failures")))
    per_unit = (observed.join(down_time(observed, repairs), "unit_id", "left").join(failures, "unit_id", "left")
                .join(units.select("unit_id", "equipment_model"), "unit_id", "left")
                .fillna(0, ["down", "n_repairs", "n_failures"]))
    seen = F.unix_micros("last_read_at") - F.unix_micros("first_read_at")
    totals = per_unit.groupBy("equipment_model").agg(
        F.count("*").alias("n_units"), F.sum("n_failures").alias("n_failures"), F.sum("n_repairs").alias("n_repairs"),
        (F.sum(seen - F.col("down")) / HOUR).alias("up_hours"), (F.sum("down") / HOUR).alias("down_hours"))
    return totals.select("*", ratio("up_hours", "n_failures").alias("mtbf_hours"),
                         ratio("down_hours", "n_repairs").alias("mttr_hours"),
                         ratio("up_hours", F.col("up_hours") + F.col("down_hours")).alias("availability"))


def alarm_outcomes(scored: DataFrame, repairs: DataFrame, *, width: int | None = DEFAULT_WIDTH) -> DataFrame:
    """One row per alarm, an unbroken run of warnings of a unit that is not failing, and what became of it.

    ``scored`` holds unit_id, cycle, read_at, fail and PRED.  An alarm is ``repaired`` when a
    repair started after its first reading and before the reading that ended it, else
    ``failed`` when that reading fails, ``false_alarm`` when it does not, and ``open`` without one.
    """
    alarm = F.coalesce((F.col("PRED") == 1) & ~F.coalesce("fail", F.lit(False)), F.lit(False))
    rows = scored.select("unit_id", "cycle", "read_at", "fail", alarm.alias("_alarm"))
    # The readings between two breaks share their number of earlier breaks with the break that ends them.
    rows = with_running(rows, ["unit_id"], "cycle", name="_breaks", value=(~F.col("_alarm")).cast("long"),
                        inclusive=False, width=width)
    runs = rows.groupBy("unit_id", "_breaks").agg(
        F.min(F.when(F.col("_alarm"), F.struct("cycle", "read_at"))).alias("_first"),
        F.count_if("_alarm").alias("n_readings"),
        F.max(F.when(~F.col("_alarm"), F.struct("read_at", "fail"))).alias("_next"))
    alarms = runs.where(F.col("_first").isNotNull()).select(
        "unit_id", F.col("_first.cycle").alias("start_cycle"), F.col("_first.read_at").alias("alarmed_at"), "n_readings", "_next")
    found = with_repairs(alarms, "alarmed_at", repairs, F.col("started_at"), "_repair", later=True)
    ended = F.col("_next").isNotNull()
    in_time = F.when(~ended | (F.col("_repair") < F.col("_next.read_at")), F.col("_repair"))
    outcome = (F.when(F.col("repaired_at").isNotNull(), "repaired").when(~ended, "open")
               .when(F.col("_next.fail"), "failed").otherwise("false_alarm"))
    return found.withColumn("repaired_at", in_time).select(
        "unit_id", "start_cycle", "alarmed_at", "n_readings", "repaired_at", outcome.alias("outcome"))


def work_list(flagged: DataFrame, units: DataFrame, repairs: DataFrame) -> DataFrame:
    """Flagged units that still need a repair, ranked within their site by probability of failure.

    ``flagged`` holds one row per unit: unit_id, reading_id, read_at, prob_pos and reason.  Units retired by
    then are left out, and so are units with a repair that ends later than the reading, or has no end.
    """
    done = repairs.groupBy("unit_id").agg(F.max("ended_at").alias("last_repaired_at"), F.max(_end()).alias("_busy_until"))
    register = units.select("unit_id", normalize_site("site_code").alias("site"), "equipment_model", "retired_at")
    rows = flagged.join(register, "unit_id", "left").join(done, "unit_id", "left")
    needed = rows.where((F.col("retired_at").isNull() | (F.col("retired_at") > F.col("read_at")))
                        & (F.col("_busy_until").isNull() | (F.col("_busy_until") <= F.col("read_at"))))
    # Unregistered units form a site of their own, which a join on NULL would lose.
    keyed = needed.withColumn("_site", F.coalesce(F.concat(F.lit("="), "site"), F.lit("")))
    return rank_descending(keyed, "prob_pos", "priority", keys=["_site"]).select(
        "site", "priority", "unit_id", "equipment_model", "reading_id", "read_at", "prob_pos", "reason", "last_repaired_at")
