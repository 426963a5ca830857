"""Plan shape of key reports: filters reach the Parquet scan and only needed columns are read."""

from __future__ import annotations

import pytest

from callstats.plans import calls, daily


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    """Show scan filters and schemas in full in plan text."""
    spark.catalog.clearCache()
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_operator_table_pushes_shifted_filters_into_the_scans(spark, mid_dir):
    plan = _plan(calls.calls_by_operator(spark, mid_dir))
    # The three-hour shifts sit on the constants, so the time filters reach the scans.
    assert "GreaterThan(time_start,2021-08-01T03:00)" in plan
    assert "GreaterThan(start_time,2021-07-31T21:00)" in plan
    assert "GreaterThan(time_start,2021-08-01T00:00)" in plan
    assert "Not(In(to_dn, [1000,1001,9999]))" in plan
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_scans_read_only_needed_columns(spark, mid_dir):
    plan = _plan(calls.in_calls_by_operator(spark, mid_dir))
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line or "FileScan" in line]
    assert schemas and all("from_userpart" not in s and "call_history_id" not in s for s in schemas)


def test_daily_report_bounds_every_fact_scan(spark, mid_dir):
    plan = _plan(daily.daily_call_report(spark, mid_dir, as_of="2026-02-01", first_day="2026-01-01"))
    assert plan.count("GreaterThan(time_start,") >= 2 and "GreaterThan(start_time," in plan
    assert "LessThan(time_end," in plan and "LessThan(end_time," in plan
