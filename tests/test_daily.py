"""Nightly report, its files and page, and the lost-calls reports against SQL."""

from __future__ import annotations

import pytest

from callstats.operators import daily_sql, dropped_sql
from callstats.plans import daily as P
from tests.compare import assert_same_rows

CASES = {
    "daily_call_report": (daily_sql.DAILY_CALL_REPORT, True),
    "daily_missed_rate": (daily_sql.DAILY_MISSED_RATE, True),
    "daily_call_series_files": (daily_sql.DAILY_CALL_SERIES_FILES, False),
    "daily_report_page": (daily_sql.DAILY_REPORT_PAGE, True),
    "dropped_calls_list": (dropped_sql.DROPPED_CALLS_LIST, True),
    "dropped_calls_page": (dropped_sql.DROPPED_CALLS_PAGE, True),
    "dropped_calls_with_caller": (dropped_sql.DROPPED_CALLS_WITH_CALLER, False),
    "dropped_call_detail": (dropped_sql.DROPPED_CALL_DETAIL, True),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, mid_dir, duck_mid, name):
    sql, ordered = CASES[name]
    rows = assert_same_rows(getattr(P, name)(spark, mid_dir), duck_mid, sql, ordered=ordered)
    assert rows
