"""Caller analytics: exact reports against SQL, sketches against exact ranks, forecast by hold-out."""

from __future__ import annotations

import bisect
import math

import pytest

from callstats.operators import callers_sql
from callstats.plans import calls as P
from tests.compare import assert_same_rows

CASES = {
    "top_callers": (callers_sql.TOP_CALLERS, True),
    "distinct_callers_by_day": (callers_sql.DISTINCT_CALLERS_BY_DAY, True),
    "call_transfer_chains": (callers_sql.CALL_TRANSFER_CHAINS, False),
    "missed_callers_without_callback": (callers_sql.MISSED_CALLERS_WITHOUT_CALLBACK, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, mid_dir, duck_mid, name):
    sql, ordered = CASES[name]
    rows = assert_same_rows(getattr(P, name)(spark, mid_dir), duck_mid, sql, ordered=ordered)
    assert rows


def test_some_unanswered_calls_were_called_back(spark, mid_dir):
    df = P.missed_callers_without_callback(spark, mid_dir)
    assert df.filter("called_back").count() > 0


def test_approx_distinct_callers_within_bounds(spark, mid_dir, duck_mid):
    exact = {r[0]: r for r in duck_mid.execute(callers_sql.DISTINCT_CALLERS_BY_DAY).fetchall()}
    got = P.distinct_callers_by_day_approx(spark, mid_dir).collect()
    assert len(got) == len(exact)
    for day, calls, approx in got:
        _, want_calls, want = exact[day]
        assert calls == want_calls
        if want < 100:
            assert approx == want
        else:
            assert abs(approx - want) <= 0.05 * want


def _within_rank(values: list[int], v: int, q: float) -> bool:
    n = len(values)
    target = math.ceil(q * n)
    lo = bisect.bisect_left(values, v) + 1
    hi = bisect.bisect_right(values, v)
    return lo <= hi and lo <= target + 0.01 * n and hi >= target - 0.01 * n


def test_wait_quantiles_within_rank_error(spark, mid_dir, duck_mid):
    per_day = {}
    for day, ms in duck_mid.execute(
            "SELECT d, ms FROM (SELECT DISTINCT id, CAST(time_start - INTERVAL 3 HOUR AS DATE) AS d, "
            "ts_waiting_ms AS ms FROM queue_calls)").fetchall():
        per_day.setdefault(day, []).append(ms)
    got = P.queue_wait_quantiles_by_day(spark, mid_dir).collect()
    assert len(got) == len(per_day)
    for day, calls, p50, p90 in got:
        values = sorted(per_day[day])
        assert calls == len(values)
        assert _within_rank(values, p50, 0.5) and _within_rank(values, p90, 0.9)


def test_talk_quantiles_within_rank_error(spark, mid_dir, duck_mid):
    per_op = {}
    for op, ms in duck_mid.execute(
            "SELECT to_dn, ts_servicing_ms FROM (SELECT DISTINCT id, to_dn, ts_servicing_ms FROM queue_calls "
            "WHERE ts_servicing_ms <> 0 AND to_dn NOT IN ('1000', '1001', '9999') "
            "AND time_start - INTERVAL 3 HOUR > TIMESTAMP '2021-08-01 00:00:00')").fetchall():
        per_op.setdefault(op, []).append(ms)
    got = P.talk_time_quantiles_by_operator(spark, mid_dir).collect()
    assert len(got) == len(per_op)
    for op, calls, p50, p90, p99 in got:
        values = sorted(per_op[op])
        assert calls == len(values)
        assert all(_within_rank(values, v, q) for v, q in ((p50, 0.5), (p90, 0.9), (p99, 0.99)))


def test_forecast_matches_seasonal_mean_and_beats_flat_mean(spark, mid_dir, duck_mid):
    # Hold out the last two weeks: forecast them from the eight weeks before.
    last = duck_mid.execute(
        "SELECT max(CAST(time_start - INTERVAL 3 HOUR AS DATE)) FROM queue_calls "
        "WHERE ts_servicing_ms <> 0").fetchone()[0]
    import datetime as dt
    cut = last - dt.timedelta(days=14)
    got = {(r.day, r.hour): r.expected_calls
           for r in P.incoming_volume_forecast(spark, mid_dir, last_day=cut).collect()}
    assert len(got) == 14 * 24
    hourly = dict(((d, h), n) for d, h, n in duck_mid.execute(
        "SELECT d, h, count(*) FROM (SELECT DISTINCT id, CAST(time_start - INTERVAL 3 HOUR AS DATE) AS d, "
        "CAST(hour(time_start - INTERVAL 3 HOUR) AS INTEGER) AS h FROM queue_calls "
        "WHERE ts_servicing_ms <> 0) GROUP BY 1, 2").fetchall())
    for (day, hour), value in got.items():
        brute = sum(hourly.get((day - dt.timedelta(days=7 * w), hour), 0)
                    for w in range(1, 11) if cut - dt.timedelta(days=55) <= day - dt.timedelta(days=7 * w) <= cut) / 8
        assert value == pytest.approx(brute)
    actual = {k: hourly.get(k, 0) for k in got}
    flat = sum(hourly.get((cut - dt.timedelta(days=i), h), 0) for i in range(56) for h in range(24)) / (56 * 24)
    err_model = sum(abs(got[k] - actual[k]) for k in got)
    err_flat = sum(abs(flat - actual[k]) for k in got)
    assert err_model < err_flat


def test_queue_daily_figures_match_sql(spark, mid_dir, duck_mid):
    assert assert_same_rows(P.queue_daily_figures(spark, mid_dir), duck_mid,
                            callers_sql.QUEUE_DAILY_FIGURES, ordered=True)


@pytest.mark.parametrize("name", ["service_level_by_day", "agent_attempt_reasons_by_day",
                                  "abandoned_after_wait_by_day"])
def test_added_reports_match_sql(spark, mid_dir, duck_mid, name):
    assert assert_same_rows(getattr(P, name)(spark, mid_dir), duck_mid,
                            getattr(callers_sql, name.upper()), ordered=True)
