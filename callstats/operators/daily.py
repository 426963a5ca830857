"""The nightly per-day call report and the chart series built from it.

Each day ``d`` counts rows inside the open window ``(d 00:00, d+1 00:00)``:
a row exactly at midnight belongs to no day, and for legs and attempts the
end must also fall before the next midnight, so a row crossing midnight or
with no end counts nowhere. All days come from one grouped pass per fact
(never one query per day) and are left-joined to a calendar, so empty days
are kept with zero counts and null means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstats.functions.clock import (DEFAULT_FIRST_DAY, LOCAL_OFFSET_HOURS, date_lit,
                                       earlier_than, later_than, mean_seconds,
                                       open_window_days, shifted, to_date)
from callstats.operators.calls import (ATTEMPT_DAY_SHIFT, QUEUE_DAY_SHIFT, missed_condition,
                                      prune_days, stored_bound, unique_rows)
from callstats.operators.legs import external_first_legs

# Epoch milliseconds of local midnight: the site clock is UTC+03:00.
LOCAL_MIDNIGHT_OFFSET_MS = LOCAL_OFFSET_HOURS * 3600 * 1000
# Series names of the chart feed and the report column each one takes.
SERIES = (("incoming", "in_calls"), ("outgoing", "out_calls"), ("cancelled", "missed_calls"))


def report_calendar(spark: SparkSession, first_day, as_of) -> DataFrame:
    """One row per day from ``first_day`` to ``as_of`` minus one day (may be empty)."""
    first, last = to_date(first_day), to_date(as_of) - dt.timedelta(days=1)
    days = spark.range(1).select(
        F.explode(F.when(date_lit(first) <= date_lit(last),
                         F.sequence(date_lit(first), date_lit(last)))).alias("day"))
    return days


def _within(df: DataFrame, first, as_of, start: str, end: str | None, hours: int = 0) -> DataFrame:
    """Pushed filters every counted row meets: it starts after ``first_day``
    00:00 and starts (or, with ``end``, ends) before ``as_of`` 00:00."""
    lo = dt.datetime.combine(to_date(first), dt.time())
    hi = dt.datetime.combine(to_date(as_of), dt.time())
    return df.filter(later_than(start, lo, hours) & earlier_than(end or start, hi, hours))


def incoming_day_rows(queue_calls: DataFrame) -> DataFrame:
    """Answered queue calls dated by their local day: ``(day, id, talk, IVR, ringing ms)``."""
    start = shifted("time_start", -LOCAL_OFFSET_HOURS)
    return (queue_calls.filter(F.col("ts_servicing_ms") != 0)
            .select(F.explode(open_window_days(start)).alias("day"), "id",
                    "ts_servicing_ms", "ts_waiting_ms", "ts_polling_ms"))


def outgoing_day_rows(segments, participants, party) -> DataFrame:
    """Plain first legs to external lines dated by the local day holding them: ``(day, id)``."""
    legs = external_first_legs(segments, participants, party)
    days = open_window_days(shifted("start_time", LOCAL_OFFSET_HOURS),
                            shifted("end_time", LOCAL_OFFSET_HOURS))
    return legs.select(F.explode(days).alias("day"), F.col("leg_id").alias("id"))


def missed_day_rows(agent_attempts: DataFrame) -> DataFrame:
    """Missed attempts dated by the day holding them: ``(day, id)``."""
    days = open_window_days(F.col("time_start"), F.col("time_end"))
    return (agent_attempts.filter(missed_condition("dropped"))
            .select(F.explode(days).alias("day"), "id"))


def incoming_figures(rows: DataFrame) -> DataFrame:
    """Per day: answered calls and mean times from ``incoming_day_rows`` (each id once per day)."""
    return (unique_rows(rows, ["day", "id"]).groupBy("day")
            .agg(F.count(F.lit(1)).alias("in_calls"),
                 mean_seconds("ts_servicing_ms").alias("talk_s"),
                 mean_seconds("ts_waiting_ms").alias("ivr_s"),
                 mean_seconds("ts_polling_ms").alias("ringing_s")))


def daily_incoming(queue_calls: DataFrame, first_day, as_of) -> DataFrame:
    """Per local day: answered calls and mean talk, IVR, ringing seconds."""
    lo, hi = (dt.datetime.combine(to_date(d), dt.time()) for d in (first_day, as_of))
    queue_calls = prune_days(queue_calls, after=stored_bound(lo, -LOCAL_OFFSET_HOURS),
                             before=stored_bound(hi, -LOCAL_OFFSET_HOURS), day_shift=QUEUE_DAY_SHIFT)
    rows = _within(queue_calls, first_day, as_of, "time_start", None, -LOCAL_OFFSET_HOURS)
    return incoming_figures(incoming_day_rows(rows))


def daily_outgoing(segments, participants, party, first_day, as_of) -> DataFrame:
    """Per local day: plain first legs to external lines inside the day's window."""
    lo = dt.datetime.combine(to_date(first_day), dt.time())
    segments = prune_days(segments, after=stored_bound(lo, LOCAL_OFFSET_HOURS))
    segs = _within(segments, first_day, as_of, "start_time", "end_time", LOCAL_OFFSET_HOURS)
    return (outgoing_day_rows(segs, participants, party)
            .groupBy("day").agg(F.count(F.lit(1)).alias("out_calls")))


def daily_missed(agent_attempts: DataFrame, first_day, as_of) -> DataFrame:
    """Per day: missed attempts (not answered elsewhere, not poll expired) inside the window."""
    lo = dt.datetime.combine(to_date(first_day), dt.time())
    agent_attempts = prune_days(agent_attempts, after=lo, day_shift=ATTEMPT_DAY_SHIFT)
    rows = _within(agent_attempts, first_day, as_of, "time_start", "time_end")
    return (unique_rows(missed_day_rows(rows), ["day", "id"])
            .groupBy("day").agg(F.count(F.lit(1)).alias("missed_calls")))


def daily_call_report(spark: SparkSession, queue_calls, agent_attempts, segments, participants,
                      party, *, as_of, first_day=DEFAULT_FIRST_DAY) -> DataFrame:
    """One row per day from ``first_day`` to ``as_of - 1``, newest first.

    Counts are 0 and means null on days without rows. The calendar has one
    row per day and each fact is pre-aggregated to one row per day, so the
    joins are between day-sized tables.
    """
    cal = report_calendar(spark, first_day, as_of)
    inc = daily_incoming(queue_calls, first_day, as_of)
    out = daily_outgoing(segments, participants, party, first_day, as_of)
    mis = daily_missed(agent_attempts, first_day, as_of)
    return (cal.join(inc, "day", "left").join(out, "day", "left").join(mis, "day", "left")
            .select("day",
                    F.coalesce("in_calls", F.lit(0)).cast("bigint").alias("in_calls"),
                    "talk_s", "ivr_s", "ringing_s",
                    F.coalesce("out_calls", F.lit(0)).cast("bigint").alias("out_calls"),
                    F.coalesce("missed_calls", F.lit(0)).cast("bigint").alias("missed_calls"))
            .orderBy(F.desc("day")))


def daily_missed_rate(spark: SparkSession, queue_calls, agent_attempts, *, as_of,
                      first_day=DEFAULT_FIRST_DAY) -> DataFrame:
    """Per report day: missed share of answered plus missed, null when both are 0."""
    cal = report_calendar(spark, first_day, as_of)
    inc = daily_incoming(queue_calls, first_day, as_of).select("day", "in_calls")
    mis = daily_missed(agent_attempts, first_day, as_of)
    both = (cal.join(inc, "day", "left").join(mis, "day", "left")
            .select("day", F.coalesce("in_calls", F.lit(0)).cast("bigint").alias("in_calls"),
                    F.coalesce("missed_calls", F.lit(0)).cast("bigint").alias("missed_calls")))
    total = F.col("in_calls") + F.col("missed_calls")
    return (both.withColumn("missed_rate", F.when(total > 0, F.col("missed_calls") / total))
            .orderBy(F.desc("day")))


def epoch_ms_of_local_midnight(day: F.Column) -> F.Column:
    """Epoch milliseconds of the day's local midnight at UTC+03:00."""
    return F.unix_date(day).cast("bigint") * 86400000 - LOCAL_MIDNIGHT_OFFSET_MS


def daily_call_series(report: DataFrame) -> DataFrame:
    """The three chart series of a daily report: ``(series, epoch_ms, n)``, oldest first."""
    stack = ", ".join(f"'{name}', {col}" for name, col in SERIES)
    return (report.select(epoch_ms_of_local_midnight(F.col("day")).alias("epoch_ms"),
                          F.expr(f"stack({len(SERIES)}, {stack}) AS (series, n)"))
            .select("series", "epoch_ms", F.col("n").cast("bigint").alias("n"))
            .orderBy("series", "epoch_ms"))


def series_json(series: DataFrame) -> DataFrame:
    """One row per series with its ``[[epoch_ms, n], ...]`` JSON text, oldest first.

    A series holds one pair per report day, so each list is bounded by the
    calendar, not by the data volume.
    """
    pairs = F.array_sort(F.collect_list(F.struct("epoch_ms", "n")))
    return series.groupBy("series").agg(
        F.to_json(F.transform(pairs, lambda p: F.array(p["epoch_ms"], p["n"]))).alias("json"))


#: Columns of the daily report that an audit compares.
FIGURES = ("in_calls", "talk_s", "ivr_s", "ringing_s", "out_calls", "missed_calls")


def report_differences(stored: DataFrame, actual: DataFrame) -> DataFrame:
    """(day, figure, stored, actual) where a stored daily report differs from a fresh one.

    Only days of the stored report are checked; null equals null. Both reports
    have one row per day, so the join is between day-sized tables.
    """
    def figures(report: DataFrame, value: str) -> DataFrame:
        return report.unpivot("day", [F.col(c).cast("bigint").alias(c) for c in FIGURES], "figure", value)
    return (figures(stored, "stored").join(figures(actual, "actual"), ["day", "figure"], "left")
            .filter(~F.col("stored").eqNullSafe(F.col("actual")))
            .orderBy("day", "figure"))
