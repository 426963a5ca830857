"""Entry points of the call reports: ``(spark, tables_dir, **parameters)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callstats.functions.clock import DEFAULT_SINCE
from callstats.operators import callers as K
from callstats.operators import calls as C
from callstats.operators import forecast as FC
from callstats.operators import legs as L
from callstats.plans.defaults import last_week_window, local_day_span, report_as_of
from callstats.plans import report_entry
from callstats.sources.tables import Tables


def _facts(t: Tables):
    return (t.queue_calls, t.agent_attempts, t.legs, t.call_participants, t.party_info)


@report_entry
def calls_by_operator(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Home-page operator table."""
    return C.calls_by_operator(*_facts(Tables.of(spark, tables_dir)), since)


@report_entry
def calls_by_operator_cancelled(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Operator table with cancelled attempts as missed."""
    return C.calls_by_operator_cancelled(*_facts(Tables.of(spark, tables_dir)), since)


@report_entry
def operator_scorecard(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Every operator with any activity, zeros filled, with mean talk seconds."""
    return C.operator_scorecard(*_facts(Tables.of(spark, tables_dir)), since)


@report_entry
def operator_daily_activity(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Per operator and local day activity counts."""
    return C.operator_daily_activity(*_facts(Tables.of(spark, tables_dir)), since)


@report_entry
def calls_by_weekday(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Per ISO weekday counts."""
    return C.calls_by_weekday(*_facts(Tables.of(spark, tables_dir)), since)


@report_entry
def calls_by_weekday_named(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE,
                           names=C.WEEKDAY_NAMES) -> DataFrame:
    """Home-page weekday table with weekday names."""
    return C.calls_by_weekday_named(*_facts(Tables.of(spark, tables_dir)), since, names)


@report_entry
def avg_calls_by_weekday(spark: SparkSession, tables_dir: str, anchor=None, as_of=None,
                         since=DEFAULT_SINCE) -> DataFrame:
    """Weekday counts per week; ``anchor`` and ``as_of`` default to the data's local day span."""
    t = Tables.of(spark, tables_dir)
    if anchor is None or as_of is None:
        first, last = local_day_span(t.queue_calls, "time_start")
        anchor = first if anchor is None else anchor
        as_of = (last if as_of is None else as_of)
    return C.avg_calls_by_weekday(*_facts(t), anchor=anchor, as_of=as_of, since=since)


@report_entry
def in_calls_by_operator(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Answered incoming calls per operator."""
    return C.in_calls_by_operator(Tables.of(spark, tables_dir).queue_calls, since)


@report_entry
def out_calls_by_operator(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Outgoing first legs per source extension."""
    t = Tables.of(spark, tables_dir)
    return C.out_calls_by_operator(t.legs, t.call_participants, t.party_info, since)


@report_entry
def out_calls_by_day(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Outgoing first legs per day, newest first."""
    t = Tables.of(spark, tables_dir)
    return C.out_calls_by_day(t.legs, t.call_participants, t.party_info, since)


@report_entry
def cancelled_by_operator(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Cancelled attempts per agent extension."""
    return C.cancelled_by_operator(Tables.of(spark, tables_dir).agent_attempts, since)


@report_entry
def avg_times_by_day(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Per day answered calls and mean times."""
    return C.avg_times_by_day(Tables.of(spark, tables_dir).queue_calls, since)


@report_entry
def operator_talk_time(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Per operator talk-time figures."""
    return C.operator_talk_time(Tables.of(spark, tables_dir).queue_calls, since)


@report_entry
def hourly_incoming_load(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Answered calls per local weekday and hour."""
    return C.hourly_incoming_load(Tables.of(spark, tables_dir).queue_calls, since)


def _window(t: Tables, lo, hi):
    if lo is None or hi is None:
        dlo, dhi = last_week_window(report_as_of(t.queue_calls))
        lo = dlo if lo is None else lo
        hi = dhi if hi is None else hi
    return lo, hi


@report_entry
def incoming_kpi_window(spark: SparkSession, tables_dir: str, lo=None, hi=None) -> DataFrame:
    """Incoming figures for a window (default: the last seven local days)."""
    t = Tables.of(spark, tables_dir)
    lo, hi = _window(t, lo, hi)
    return C.incoming_kpi_window(t.queue_calls, lo, hi)


@report_entry
def outgoing_kpi_window(spark: SparkSession, tables_dir: str, lo=None, hi=None) -> DataFrame:
    """Outgoing count for a window (default: the last seven local days)."""
    t = Tables.of(spark, tables_dir)
    lo, hi = _window(t, lo, hi)
    return C.outgoing_kpi_window(t.legs, t.call_participants, t.party_info, lo, hi)


@report_entry
def missed_kpi_window(spark: SparkSession, tables_dir: str, lo=None, hi=None) -> DataFrame:
    """Missed count for a window (default: the last seven local days)."""
    t = Tables.of(spark, tables_dir)
    lo, hi = _window(t, lo, hi)
    return C.missed_kpi_window(t.agent_attempts, lo, hi)


@report_entry
def outgoing_calls_window(spark: SparkSession, tables_dir: str, lo=None, hi=None) -> DataFrame:
    """Outgoing legs listed for a window (default: the last seven local days)."""
    t = Tables.of(spark, tables_dir)
    lo, hi = _window(t, lo, hi)
    return C.outgoing_calls_window(t.legs, t.call_participants, t.party_info, lo, hi)


@report_entry
def outgoing_calls_count_window(spark: SparkSession, tables_dir: str, lo=None, hi=None) -> DataFrame:
    """Outgoing legs counted on the ``-3 h`` clock (default: the last seven local days)."""
    t = Tables.of(spark, tables_dir)
    lo, hi = _window(t, lo, hi)
    return C.outgoing_calls_count_window(t.legs, t.call_participants, t.party_info, lo, hi)


@report_entry
def outgoing_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete leg with its parties."""
    t = Tables.of(spark, tables_dir)
    return L.outgoing_legs(t.legs, t.call_participants, t.party_info)


@report_entry
def top_callers(spark: SparkSession, tables_dir: str, k: int = 20, since=DEFAULT_SINCE) -> DataFrame:
    """The busiest caller numbers."""
    return K.top_callers(Tables.of(spark, tables_dir).queue_calls, k, since)


@report_entry
def distinct_callers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct callers per local day."""
    return K.distinct_callers_by_day(Tables.of(spark, tables_dir).queue_calls)


@report_entry
def distinct_callers_by_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct callers per local day."""
    return K.distinct_callers_by_day_approx(Tables.of(spark, tables_dir).queue_calls)


@report_entry
def queue_wait_quantiles_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IVR wait quantiles per local day."""
    return K.queue_wait_quantiles_by_day(Tables.of(spark, tables_dir).queue_calls)


@report_entry
def talk_time_quantiles_by_operator(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Talk-time quantiles per operator."""
    return K.talk_time_quantiles_by_operator(Tables.of(spark, tables_dir).queue_calls, since)


@report_entry
def call_transfer_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per call leg counts and transfer path."""
    t = Tables.of(spark, tables_dir)
    return K.call_transfer_chains(t.call_segments, t.call_participants, t.party_info)


@report_entry
def missed_callers_without_callback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unanswered calls marked with whether the number was called back within 24 hours."""
    t = Tables.of(spark, tables_dir)
    return K.missed_callers_without_callback(t.queue_calls, t.legs, t.call_participants,
                                             t.party_info)


@report_entry
def incoming_volume_forecast(spark: SparkSession, tables_dir: str, last_day=None,
                             weeks: int = FC.DEFAULT_WEEKS,
                             horizon_days: int = FC.DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Hourly answered-call forecast for the days after ``last_day`` (default: last local call day)."""
    t = Tables.of(spark, tables_dir)
    if last_day is None:
        last_day = local_day_span(t.queue_calls.filter("ts_servicing_ms != 0"), "time_start")[1]
    return FC.incoming_volume_forecast(spark, t.queue_calls, last_day=last_day, weeks=weeks,
                                       horizon_days=horizon_days)


@report_entry
def queue_daily_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per queue and local day call figures."""
    return K.queue_daily_figures(Tables.of(spark, tables_dir).queue_calls)


@report_entry
def service_level_by_day(spark: SparkSession, tables_dir: str,
                         threshold_s: int = K.DEFAULT_SERVICE_LEVEL_SECONDS) -> DataFrame:
    """Share of answered calls served within the wait threshold, per local day."""
    return K.service_level_by_day(Tables.of(spark, tables_dir).queue_calls, threshold_s)


@report_entry
def agent_attempt_reasons_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unanswered attempts per agent and day, by reason."""
    return K.agent_attempt_reasons_by_day(Tables.of(spark, tables_dir).agent_attempts)


@report_entry
def abandoned_after_wait_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unanswered calls per local day by the caller's wait before hanging up."""
    return K.abandoned_after_wait_by_day(Tables.of(spark, tables_dir).queue_calls)
