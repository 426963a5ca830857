"""Per-operator, per-weekday and per-day call counts.

Three facts feed these reports:

- answered incoming calls: ``queue_calls`` rows with non-zero talk time, read
  on a clock three hours behind UTC;
- outgoing calls: plain first legs from an extension (see ``legs``), read on
  a clock three hours ahead of UTC;
- missed attempts: ``agent_attempts`` rows, read on the stored clock, whose
  meaning of "missed" depends on the report.

``queue_calls`` and ``agent_attempts`` may hold exact copies of a row; every
count takes each id once. Copies are whole-row equal, so filters run before
the de-duplication, which is a hash distinct over the id and the columns the
report reads (balanced, since the id is part of the key). The three facts are combined by a union and one grouped aggregate,
so the final shuffle carries one pre-aggregated row per key and partition.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callstats.functions.clock import (DEFAULT_SINCE, LOCAL_OFFSET_HOURS, earlier_than,
                                       iso_weekday, later_than, local_day, mean_seconds,
                                       to_date, to_datetime)
from callstats.operators.legs import external_first_legs

# Extensions left out of the operator reports: service extensions and voicemail.
EXCLUDED_OPERATORS = ("1000", "1001", "9999")
# Source extensions left out of the outgoing counts.
EXCLUDED_OUT_OPERATORS = ("1000", "1001")
# Reasons an agent did not take a call, exact text.
ANSWERED = "Answered"
POLL_EXPIRED = "Poll expired"
USER_REQUESTED = "User requested"
CANCELLED = "Cancelled"
# English weekday names, Monday first.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Clock shift of each fact, in hours from the stored UTC times.
IN_SHIFT = -LOCAL_OFFSET_HOURS
OUT_SHIFT = LOCAL_OFFSET_HOURS


# Queue-call and attempt columns the reports read after de-duplication.
IN_COLUMNS = ("to_dn", "time_start", "ts_servicing_ms", "ts_waiting_ms", "ts_polling_ms")
MISSED_COLUMNS = ("ag_num", "time_start", "time_end")


# Set while a report is built over tables that already hold one row per id.
_IDS_UNIQUE: ContextVar[bool] = ContextVar("callstats_ids_unique", default=False)


@contextmanager
def ids_already_unique(flag: bool = True):
    """Build reports without dropping copies: the inputs hold each id once (loaded tables)."""
    token = _IDS_UNIQUE.set(flag)
    try:
        yield
    finally:
        _IDS_UNIQUE.reset(token)


def once_per_id(df: DataFrame, columns=(), key: str = "id") -> DataFrame:
    """``key`` and ``columns`` of ``df``, one row per ``key``.

    Copies of a row are whole-row equal, so their projections are equal too:
    a distinct over the projected columns drops the copies with a hash
    aggregate (no sort) and shuffles only the columns a report reads. Over
    tables that already hold each id once (see ``ids_already_unique``) the
    projection alone is returned and no shuffle is needed.
    """
    rows = df.select(key, *columns)
    return rows if _IDS_UNIQUE.get() else rows.distinct()


# How the loaded tables date their ``day`` partitions: queue calls by local call day
# (stored time - 3 h), attempts by the stored day.
QUEUE_DAY_SHIFT = -LOCAL_OFFSET_HOURS
ATTEMPT_DAY_SHIFT = 0


def prune_days(df: DataFrame, *, after=None, before=None, day_shift: int = 0) -> DataFrame:
    """Keep only the ``day`` partitions that rows with stored time in ``(after, before)`` fall on.

    Applies when ``df`` carries the loaded tables' ``day`` partition column
    (``day`` = date of the stored time shifted by ``day_shift`` hours); the
    day filter is implied by the time filter the report applies anyway, so
    rows are unchanged and Spark skips whole partitions.
    """
    if "day" not in df.columns:
        return df
    shift = dt.timedelta(hours=day_shift)
    if after is not None:
        df = df.filter(F.col("day") >= F.lit((to_datetime(after) + shift).date()))
    if before is not None:
        df = df.filter(F.col("day") <= F.lit((to_datetime(before) + shift).date()))
    return df


def stored_bound(value, hours: int):
    """The stored-time bound of a filter ``stored + hours`` against ``value``."""
    return None if value is None else to_datetime(value) - dt.timedelta(hours=hours)


def unique_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` (no shuffle when ids are already unique)."""
    return df if _IDS_UNIQUE.get() else df.dropDuplicates(keys)


def answered_incoming(queue_calls: DataFrame, since=None, *, excluded=EXCLUDED_OPERATORS,
                      operator_required: bool = True, columns=IN_COLUMNS) -> DataFrame:
    """Answered queue calls (talk time not null and not 0), each id once, with ``columns``.

    ``since`` applies to ``time_start - 3 h``; ``excluded`` extensions and,
    with ``operator_required``, null ``to_dn`` drop out.
    """
    cond = F.col("ts_servicing_ms") != 0
    if since is not None:
        cond = cond & later_than("time_start", since, IN_SHIFT)
    if operator_required:
        cond = cond & F.col("to_dn").isNotNull()
    if excluded:
        cond = cond & ~F.col("to_dn").isin(*excluded)
    rows = prune_days(queue_calls, after=stored_bound(since, IN_SHIFT), day_shift=QUEUE_DAY_SHIFT)
    return once_per_id(rows.filter(cond), columns)


def missed_condition(rule: str) -> F.Column:
    """Which attempts count as missed.

    ``dropped``: any reason except answered elsewhere or poll expired;
    ``cancelled``: cancelled by the caller; ``poll_expired``: ringing ran out.
    """
    reason = F.col("reason_noanswerdesc")
    if rule == "dropped":
        return reason.isNotNull() & ~reason.isin(ANSWERED, POLL_EXPIRED)
    if rule == "cancelled":
        return reason == CANCELLED
    if rule == "poll_expired":
        return reason == POLL_EXPIRED
    raise ValueError(f"unknown missed rule {rule!r}")


# The clock each missed rule reads its start date on.
MISSED_SHIFT = {"dropped": 0, "cancelled": IN_SHIFT, "poll_expired": 0}


def missed_attempts(agent_attempts: DataFrame, since=None, *, rule: str = "dropped",
                    excluded=EXCLUDED_OPERATORS, columns=MISSED_COLUMNS) -> DataFrame:
    """Missed attempts under ``rule``, each id once, with ``columns``."""
    cond = missed_condition(rule)
    if since is not None:
        cond = cond & later_than("time_start", since, MISSED_SHIFT[rule])
    if excluded:
        cond = cond & F.col("ag_num").isNotNull() & ~F.col("ag_num").isin(*excluded)
    rows = prune_days(agent_attempts, after=stored_bound(since, MISSED_SHIFT[rule]),
                      day_shift=ATTEMPT_DAY_SHIFT)
    return once_per_id(rows.filter(cond), columns)


def outgoing_external(segments: DataFrame, participants: DataFrame, party: DataFrame,
                      since=None, *, excluded=EXCLUDED_OUT_OPERATORS,
                      external_only: bool = True) -> DataFrame:
    """Plain first legs from an extension, started after ``since`` (``+3 h`` clock)."""
    segments = prune_days(segments, after=stored_bound(since, OUT_SHIFT))
    legs = external_first_legs(segments, participants, party, external_only=external_only)
    if since is not None:
        legs = legs.filter(later_than("start_time", since, OUT_SHIFT))
    if excluded:
        legs = legs.filter(~F.col("src_dn").isin(*excluded))
    return legs


def _tagged(df: DataFrame, key_cols: list, which: int, extra: dict | None = None) -> DataFrame:
    cols = [*key_cols,
            F.lit(1 if which == 0 else 0).alias("_in"),
            F.lit(1 if which == 1 else 0).alias("_out"),
            F.lit(1 if which == 2 else 0).alias("_missed")]
    if extra is not None:
        cols.append(extra.get(which, F.lit(None).cast("bigint")).alias("_talk_ms"))
    return df.select(*cols)


def combine_sources(in_rows: DataFrame, out_rows: DataFrame, missed_rows: DataFrame,
                    keys: dict[int, list], names: list[str], *, how: str = "inner",
                    with_talk: bool = False) -> DataFrame:
    """Count the three facts per key with one union and one aggregate.

    ``keys[i]`` gives the key columns of source ``i`` (in, out, missed),
    aliased to ``names``. ``how='inner'`` keeps keys present in all three
    facts; ``how='full'`` keeps keys present in any, with zero counts.
    """
    talk = {0: F.col("ts_servicing_ms")} if with_talk else None
    union = (_tagged(in_rows, keys[0], 0, talk)
             .unionByName(_tagged(out_rows, keys[1], 1, talk))
             .unionByName(_tagged(missed_rows, keys[2], 2, talk)))
    aggs = [F.sum("_in").cast("bigint").alias("in_calls"),
            F.sum("_out").cast("bigint").alias("out_calls"),
            F.sum("_missed").cast("bigint").alias("missed_calls")]
    if with_talk:
        aggs.append(mean_seconds("_talk_ms").alias("talk_s"))
    counts = union.groupBy(*names).agg(*aggs)
    if how == "inner":
        counts = counts.filter((F.col("in_calls") > 0) & (F.col("out_calls") > 0)
                               & (F.col("missed_calls") > 0))
    elif how != "full":
        raise ValueError("how must be 'inner' or 'full'")
    return counts


def calls_by_operator(queue_calls: DataFrame, agent_attempts: DataFrame, segments: DataFrame,
                      participants: DataFrame, party: DataFrame, since=DEFAULT_SINCE, *,
                      missed_rule: str = "dropped", how: str = "inner") -> DataFrame:
    """Per operator extension: answered incoming, outgoing external and missed counts.

    With ``how='inner'`` only operators present in all three facts are kept,
    as on the home page. Ordered by operator text.
    """
    inc = answered_incoming(queue_calls, since, columns=("to_dn",))
    out = outgoing_external(segments, participants, party, since)
    missed = missed_attempts(agent_attempts, since, rule=missed_rule, columns=("ag_num",))
    keys = {0: [F.col("to_dn").alias("operator")], 1: [F.col("src_dn").alias("operator")],
            2: [F.col("ag_num").alias("operator")]}
    return combine_sources(inc, out, missed, keys, ["operator"], how=how).orderBy("operator")


def calls_by_operator_cancelled(queue_calls, agent_attempts, segments, participants, party,
                                since=DEFAULT_SINCE) -> DataFrame:
    """Operator table where missed means cancelled by the caller (``-3 h`` clock)."""
    return calls_by_operator(queue_calls, agent_attempts, segments, participants, party, since,
                             missed_rule="cancelled")


def operator_scorecard(queue_calls, agent_attempts, segments, participants, party,
                       since=DEFAULT_SINCE) -> DataFrame:
    """All operators with any of the three counts (zeros filled) and mean talk seconds."""
    inc = answered_incoming(queue_calls, since, columns=("to_dn", "ts_servicing_ms"))
    out = outgoing_external(segments, participants, party, since)
    missed = missed_attempts(agent_attempts, since, columns=("ag_num",))
    keys = {0: [F.col("to_dn").alias("operator")], 1: [F.col("src_dn").alias("operator")],
            2: [F.col("ag_num").alias("operator")]}
    return (combine_sources(inc, out, missed, keys, ["operator"], how="full", with_talk=True)
            .select("operator", "in_calls", "out_calls", "missed_calls", "talk_s")
            .orderBy("operator"))


def operator_daily_activity(queue_calls, agent_attempts, segments, participants, party,
                            since=DEFAULT_SINCE) -> DataFrame:
    """Per operator and local day: the three counts, zeros where a fact has none.

    Each fact is dated on its own clock: ``time_start - 3 h`` for queue calls,
    ``start_time + 3 h`` for legs, ``time_start`` for attempts.
    """
    inc = answered_incoming(queue_calls, since, columns=("to_dn", "time_start"))
    out = outgoing_external(segments, participants, party, since)
    missed = missed_attempts(agent_attempts, since, columns=("ag_num", "time_start"))
    keys = {0: [F.col("to_dn").alias("operator"), local_day("time_start", IN_SHIFT).alias("day")],
            1: [F.col("src_dn").alias("operator"), local_day("start_time", OUT_SHIFT).alias("day")],
            2: [F.col("ag_num").alias("operator"), F.to_date("time_start").alias("day")]}
    return (combine_sources(inc, out, missed, keys, ["operator", "day"], how="full")
            .select("operator", "day", "in_calls", "out_calls", "missed_calls"))


def calls_by_weekday(queue_calls, agent_attempts, segments, participants, party,
                     since=DEFAULT_SINCE) -> DataFrame:
    """Per ISO weekday of the stored time: in, out and poll-expired counts.

    The ``since`` filter uses each fact's shifted clock while the weekday is
    taken from the stored time. Only weekdays present in all three are kept.
    """
    inc = answered_incoming(queue_calls, since, columns=("time_start",))
    out = outgoing_external(segments, participants, party, since)
    missed = missed_attempts(agent_attempts, since, rule="poll_expired", columns=("time_start",))
    keys = {0: [iso_weekday("time_start").alias("weekday")],
            1: [iso_weekday("start_time").alias("weekday")],
            2: [iso_weekday("time_start").alias("weekday")]}
    return combine_sources(inc, out, missed, keys, ["weekday"]).orderBy("weekday")


def weeks_between(anchor, as_of) -> int:
    """Whole weeks from ``anchor`` to ``as_of``, nearest, halves to even."""
    days = (to_date(as_of) - to_date(anchor)).days
    return round(days / 7)


def avg_calls_by_weekday(queue_calls, agent_attempts, segments, participants, party, *,
                         anchor, as_of, since=DEFAULT_SINCE) -> DataFrame:
    """Weekday counts divided by the number of weeks since ``anchor`` (integer division)."""
    weeks = weeks_between(anchor, as_of)
    if weeks < 1:
        raise ValueError(f"need at least one week between {anchor} and {as_of}, got {weeks}")
    counts = calls_by_weekday(queue_calls, agent_attempts, segments, participants, party, since)
    return counts.select(
        "weekday",
        *[F.expr(f"{c} div {weeks}").cast("bigint").alias(c)
          for c in ("in_calls", "out_calls", "missed_calls")]).orderBy("weekday")


def label_weekdays(df: DataFrame, names=WEEKDAY_NAMES, *, column: str = "weekday",
                   strict: bool = True) -> DataFrame:
    """Replace weekday numbers by names while row ``i`` holds weekday ``i``.

    After a gap the positions no longer match, so later rows keep their
    number as text, as on the site; ``strict=False`` names every weekday.
    The input is a per-weekday table (at most seven rows), so the global
    ordering window is bounded.
    """
    if len(names) != 7:
        raise ValueError("seven weekday names are needed")
    all_names = F.array(*[F.lit(n) for n in names])
    if strict:
        pos = F.row_number().over(Window.orderBy(column))
        label = F.when(F.col(column) == pos, F.element_at(all_names, pos)) \
            .otherwise(F.col(column).cast("string"))
    else:
        label = F.element_at(all_names, F.col(column))
    rest = [c for c in df.columns if c != column]
    return df.select(label.alias("day_label"), *rest, F.col(column).alias("_order")) \
        .orderBy("_order").drop("_order")


def calls_by_weekday_named(queue_calls, agent_attempts, segments, participants, party,
                           since=DEFAULT_SINCE, names=WEEKDAY_NAMES) -> DataFrame:
    """Home-page weekday table: weekday counts labelled with names."""
    return label_weekdays(
        calls_by_weekday(queue_calls, agent_attempts, segments, participants, party, since), names)


def in_calls_by_operator(queue_calls: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Answered incoming calls per operator extension."""
    return (answered_incoming(queue_calls, since, columns=("to_dn",))
            .groupBy(F.col("to_dn").alias("operator"))
            .agg(F.count(F.lit(1)).alias("calls"))
            .orderBy("operator"))


def out_calls_by_operator(segments, participants, party, since=DEFAULT_SINCE) -> DataFrame:
    """Outgoing plain first legs per source extension, any destination type."""
    return (outgoing_external(segments, participants, party, since, external_only=False)
            .groupBy(F.col("src_dn").alias("operator"))
            .agg(F.count(F.lit(1)).alias("calls"))
            .orderBy("operator"))


def out_calls_by_day(segments, participants, party, since=DEFAULT_SINCE) -> DataFrame:
    """Outgoing plain first legs per stored calendar day, newest first."""
    return (outgoing_external(segments, participants, party, since, excluded=None,
                              external_only=False)
            .groupBy(F.to_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("calls"))
            .orderBy(F.desc("day")))


def cancelled_by_operator(agent_attempts: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Attempts cancelled by the caller per agent extension; null agent last."""
    return (missed_attempts(agent_attempts, since, rule="cancelled", excluded=None, columns=("ag_num",))
            .groupBy(F.col("ag_num").alias("operator"))
            .agg(F.count(F.lit(1)).alias("calls"))
            .orderBy(F.asc_nulls_last("operator")))


def _time_means(prefix: str = "") -> list:
    return [mean_seconds("ts_servicing_ms").alias(f"{prefix}talk_s"),
            mean_seconds("ts_waiting_ms").alias(f"{prefix}ivr_s"),
            mean_seconds("ts_polling_ms").alias(f"{prefix}ringing_s")]


def avg_times_by_day(queue_calls: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Per stored calendar day: answered calls and mean talk, IVR and ringing seconds."""
    rows = answered_incoming(queue_calls, since, excluded=None, operator_required=False,
                             columns=IN_COLUMNS[1:])
    return (rows.groupBy(F.to_date("time_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("calls"), *_time_means())
            .orderBy(F.desc("day")))


def operator_talk_time(queue_calls: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Per operator: answered calls, total talk and mean talk, IVR, ringing seconds."""
    return (answered_incoming(queue_calls, since, columns=("to_dn", *IN_COLUMNS[2:]))
            .groupBy(F.col("to_dn").alias("operator"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.sum("ts_servicing_ms").cast("bigint").alias("talk_total_ms"),
                 *_time_means())
            .orderBy("operator"))


def hourly_incoming_load(queue_calls: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Answered calls, mean IVR wait and mean talk per local weekday and hour."""
    local = F.col("time_start") + F.lit(dt.timedelta(hours=IN_SHIFT))
    rows = answered_incoming(queue_calls, since, excluded=None, operator_required=False,
                             columns=("time_start", "ts_waiting_ms", "ts_servicing_ms"))
    return (rows.groupBy(iso_weekday(local).alias("weekday"), F.hour(local).alias("hour"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 mean_seconds("ts_waiting_ms").alias("wait_s"),
                 mean_seconds("ts_servicing_ms").alias("talk_s"))
            .orderBy("weekday", "hour"))


def incoming_kpi_window(queue_calls: DataFrame, lo, hi) -> DataFrame:
    """One row: answered calls with ``lo < time_start - 3 h < hi`` and their mean times."""
    queue_calls = prune_days(queue_calls, after=stored_bound(lo, IN_SHIFT),
                             before=stored_bound(hi, IN_SHIFT), day_shift=QUEUE_DAY_SHIFT)
    rows = once_per_id(queue_calls.filter(
        (F.col("ts_servicing_ms") != 0) & later_than("time_start", lo, IN_SHIFT)
        & earlier_than("time_start", hi, IN_SHIFT)), ("ts_servicing_ms", "ts_waiting_ms", "ts_polling_ms"))
    return rows.agg(F.count(F.lit(1)).alias("calls"), *_time_means())


def outgoing_kpi_window(segments, participants, party, lo, hi) -> DataFrame:
    """One row: plain first legs to external lines inside ``(lo, hi)`` on the ``+3 h`` clock."""
    segments = prune_days(segments, after=stored_bound(lo, OUT_SHIFT))
    legs = outgoing_external(segments, participants, party, excluded=None)
    legs = legs.filter(later_than("start_time", lo, OUT_SHIFT)
                       & earlier_than("end_time", hi, OUT_SHIFT))
    return legs.agg(F.count(F.lit(1)).alias("calls"))


def missed_kpi_window(agent_attempts: DataFrame, lo, hi) -> DataFrame:
    """One row: missed attempts with ``time_start > lo`` and ``time_end < hi``."""
    agent_attempts = prune_days(agent_attempts, after=stored_bound(lo, 0), day_shift=ATTEMPT_DAY_SHIFT)
    rows = once_per_id(agent_attempts.filter(
        missed_condition("dropped") & later_than("time_start", lo) & earlier_than("time_end", hi)))
    return rows.agg(F.count(F.lit(1)).alias("calls"))


def outgoing_calls_window(segments, participants, party, lo, hi) -> DataFrame:
    """Plain legs from an extension inside ``(lo, hi)`` on the ``+3 h`` clock, any sequence."""
    segments = prune_days(segments, after=stored_bound(lo, OUT_SHIFT))
    legs = external_first_legs(segments, participants, party, first_leg_only=False,
                               external_only=False)
    shift = F.lit(dt.timedelta(hours=OUT_SHIFT))
    return (legs.filter(later_than("start_time", lo, OUT_SHIFT)
                        & earlier_than("end_time", hi, OUT_SHIFT))
            .select("leg_id", "call_id",
                    (F.col("start_time") + shift).alias("start_local"),
                    (F.col("end_time") + shift).alias("end_local"),
                    F.col("action_id").alias("act"), "src_display_name", "dst_dn"))


def outgoing_calls_count_window(segments, participants, party, lo, hi, *,
                                hours: int = -LOCAL_OFFSET_HOURS) -> DataFrame:
    """One row: plain legs from an extension inside ``(lo, hi)`` on a ``-3 h`` clock."""
    segments = prune_days(segments, after=stored_bound(lo, hours))
    legs = external_first_legs(segments, participants, party, first_leg_only=False,
                               external_only=False)
    return (legs.filter(later_than("start_time", lo, hours) & earlier_than("end_time", hi, hours))
            .agg(F.count(F.lit(1)).alias("calls")))
