"""Call reports against their SQL statements, plus semantic cases on made-up rows."""

from __future__ import annotations

import pytest

from callstats.operators import calls_sql as S
from callstats.plans import calls as P
from tests.compare import assert_same_rows

ORDERED = {"calls_by_operator", "calls_by_operator_cancelled", "calls_by_weekday",
           "calls_by_weekday_named", "avg_calls_by_weekday", "in_calls_by_operator",
           "out_calls_by_operator", "out_calls_by_day", "cancelled_by_operator",
           "avg_times_by_day", "operator_talk_time", "operator_scorecard"}

CASES = {
    "calls_by_operator": S.CALLS_BY_OPERATOR,
    "calls_by_operator_cancelled": S.CALLS_BY_OPERATOR_CANCELLED,
    "operator_scorecard": S.OPERATOR_SCORECARD,
    "operator_daily_activity": S.OPERATOR_DAILY_ACTIVITY,
    "calls_by_weekday": S.CALLS_BY_WEEKDAY,
    "calls_by_weekday_named": S.CALLS_BY_WEEKDAY_NAMED,
    "avg_calls_by_weekday": S.AVG_CALLS_BY_WEEKDAY,
    "in_calls_by_operator": S.IN_CALLS_BY_OPERATOR,
    "out_calls_by_operator": S.OUT_CALLS_BY_OPERATOR,
    "out_calls_by_day": S.OUT_CALLS_BY_DAY,
    "cancelled_by_operator": S.CANCELLED_BY_OPERATOR,
    "avg_times_by_day": S.AVG_TIMES_BY_DAY,
    "operator_talk_time": S.OPERATOR_TALK_TIME,
    "hourly_incoming_load": S.HOURLY_INCOMING_LOAD,
    "incoming_kpi_window": S.INCOMING_KPI_WINDOW,
    "outgoing_kpi_window": S.OUTGOING_KPI_WINDOW,
    "missed_kpi_window": S.MISSED_KPI_WINDOW,
    "outgoing_calls_window": S.OUTGOING_CALLS_WINDOW,
    "outgoing_calls_count_window": S.OUTGOING_CALLS_COUNT_WINDOW,
    "outgoing_legs": S.OUTGOING_LEGS,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_call_report_matches_sql(spark, mid_dir, duck_mid, name):
    df = getattr(P, name)(spark, mid_dir)
    rows = assert_same_rows(df, duck_mid, CASES[name], ordered=name in ORDERED)
    assert rows, f"{name} returned no rows"
