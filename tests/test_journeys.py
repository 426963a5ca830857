"""Whole calls, line and staff planning, and membership reports."""

from __future__ import annotations

import math
import os

import pytest

from callstats.operators import capacity, journeys_sql
from callstats.operators import journeys as J
from callstats.plans import customers, daily, journeys
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for
from tests.rows import attempt, frame, queue_call, ts

CASES = {
    "call_journeys": (journeys.call_journeys, journeys_sql.CALL_JOURNEYS, False),
    "repeat_callers_by_day": (journeys.repeat_callers_by_day, journeys_sql.REPEAT_CALLERS_BY_DAY, True),
    "line_peak_load_by_day": (journeys.line_peak_load_by_day, journeys_sql.LINE_PEAK_LOAD_BY_DAY, True),
    "registration_cohorts": (customers.registration_cohorts, journeys_sql.REGISTRATION_COHORTS, True),
    "registration_contact_list": (customers.registration_contact_list, journeys_sql.REGISTRATION_CONTACT_LIST, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    report, sql, ordered = CASES[name]
    assert assert_same_rows(report(spark, path), duck_for(path), sql, ordered=ordered)


def test_repeat_callers_need_a_later_call_within_the_hour(spark):
    rows = [queue_call(1, ts(9, 12), servicing=0, caller="+1"), queue_call(2, ts(9, 13), caller="+1 "),
            queue_call(3, ts(9, 12), servicing=0, caller="+2"), queue_call(4, ts(9, 13, 0, 1), caller="+2"),
            queue_call(5, ts(9, 12), servicing=0, caller="+3"), queue_call(6, ts(9, 12), caller="+3"),
            queue_call(7, ts(9, 12), servicing=None, caller="+4"), queue_call(8, ts(9, 12), servicing=0, caller="Anonymous")]
    got = J.repeat_callers_by_day(frame(spark, "queue_calls", rows + rows[:2])).collect()
    assert [(r.unanswered_callers, r.repeat_callers) for r in got] == [(3, 1)]


def test_attempts_without_a_call_are_kept_apart(spark):
    calls = frame(spark, "queue_calls", [queue_call(1, ts(9), call_id="C1")])
    tries = frame(spark, "agent_attempts", [attempt(i, ts(9), ts(9), call_id=c) for i, c in ((1, "C1"), (2, "C9"), (2, "C9"), (3, None))])
    assert sorted(r.id for r in J.attempts_without_call(tries, calls).collect()) == [2, 3]


@pytest.mark.parametrize("load", [0.01, 0.9, 3.0, 17.4])
def test_operators_match_the_textbook_formula(load):
    def in_time(n):
        last = load ** n / math.factorial(n) * n / (n - load)
        waits = last / (sum(load ** k / math.factorial(k) for k in range(n)) + last)
        return 1 - waits * math.exp(-(n - load) * 20 / 180)
    want = next(n for n in range(math.floor(load) + 1, 100) if in_time(n) >= 0.8)
    assert capacity.operators_for(load, 180, 20, 0.8) == want


def test_operators_for_thousands_of_calls():
    assert 5000 < capacity.operators_for(5000, 180, 20, 0.8) < 5200


def test_calls_an_hour_count_days_without_calls(spark):
    # Friday 9 January and Friday 23 January 2026; the Friday between has no call.
    rows = [queue_call(i, ts(d, 12), servicing=90000) for i, d in enumerate((9, 9, 9, 23))]
    row = capacity.operators_needed_by_hour(frame(spark, "queue_calls", rows)).first()
    assert (row.weekday, row.hour) == (5, 9)
    assert row.calls_per_hour == pytest.approx(4 / 3) and row.load == pytest.approx(4 / 3 * 90 / 3600)


def test_audit_lists_only_changed_figures(spark, small_dir):
    report = daily.daily_call_report(spark, small_dir)
    assert daily.daily_report_audit(spark, small_dir, report).isEmpty()
    day = report.filter("in_calls > 0").first().day
    stale = report.selectExpr("day", f"if(day = date'{day}', in_calls - 1, in_calls) AS in_calls",
                              "talk_s", "ivr_s", "ringing_s", "out_calls", "missed_calls")
    got = daily.daily_report_audit(spark, small_dir, stale).collect()
    assert [(r.day, r.figure, r.actual - r.stored) for r in got] == [(day, "in_calls", 1)]
