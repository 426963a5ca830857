"""Reports over the loaded tables equal those over the raw tables, with fewer shuffles."""

from __future__ import annotations

import tempfile

import pytest

from callstats.plans import calls as PC
from callstats.plans import daily as PD
from callstats.plans import loads
from callstats.sources.tables import LoadedTables

REPORTS = [PC.calls_by_operator, PC.operator_scorecard, PC.calls_by_weekday, PC.avg_times_by_day,
           PC.incoming_kpi_window, PC.top_callers, PC.distinct_callers_by_day,
           PC.missed_callers_without_callback, PD.daily_call_report, PD.dropped_calls_list,
           PD.dropped_call_detail, PC.outgoing_legs, PC.out_calls_by_day, PC.outgoing_calls_window,
           PC.call_transfer_chains]


@pytest.fixture(scope="module")
def loaded(spark, mid_dir):
    out = tempfile.mkdtemp(prefix="callstats-loaded-")
    loads.run_load_queue_calls(spark, mid_dir, out)
    loads.run_load_agent_attempts(spark, mid_dir, out)
    loads.run_load_call_legs(spark, mid_dir, out)
    return LoadedTables(spark, out, mid_dir)


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_same_rows_as_raw_tables(spark, mid_dir, loaded, report):
    raw = sorted(map(tuple, report(spark, mid_dir).collect()), key=repr)
    got = sorted(map(tuple, report(spark, loaded).collect()), key=repr)
    assert got == raw and got


def _exchanges(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning")


def test_loaded_tables_skip_the_copy_shuffle(spark, mid_dir, loaded):
    assert _exchanges(PC.calls_by_operator(spark, loaded)) < _exchanges(PC.calls_by_operator(spark, mid_dir))


def test_time_filters_prune_day_partitions(spark, loaded):
    df = PC.incoming_kpi_window(spark, loaded, lo="2026-03-01 00:00:00", hi="2026-03-08 00:00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "day#" in plan
    raw_days = df.first()
    assert raw_days.calls > 0


def test_leg_windows_prune_day_partitions(spark, loaded):
    window = PC.outgoing_kpi_window(spark, loaded, lo="2026-03-01 00:00:00", hi="2026-03-08 00:00:00")
    report = PD.daily_call_report(spark, loaded, as_of="2026-03-08", first_day="2026-03-01")
    for df, scans in ((window, 1), (report, 3)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("PartitionFilters: [isnotnull(day") == scans


def test_leg_reports_read_the_resolved_legs(spark, mid_dir, loaded):
    def joins(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return plan.count("Join")
    assert joins(PC.out_calls_by_day(spark, loaded)) == 0 < joins(PC.out_calls_by_day(spark, mid_dir))
