"""Funnel, balance and IP reports against their SQL statements."""

from __future__ import annotations

import pytest

from callstats.operators import balances_sql, funnel_sql, geo_sql
from callstats.operators.calls_sql import CALLS_BY_OPERATOR
from callstats.plans import customers as P
from tests.compare import assert_same_rows, spark_rows

CASES = {
    "incomplete_regs_by_day": (funnel_sql.INCOMPLETE_REGS_BY_DAY, True),
    "incomplete_regs_series": (funnel_sql.INCOMPLETE_REGS_SERIES, True),
    "incomplete_regs_today": (funnel_sql.INCOMPLETE_REGS_TODAY, True),
    "incomplete_regs_total": (funnel_sql.INCOMPLETE_REGS_TOTAL, True),
    "unverified_accounts": (funnel_sql.UNVERIFIED_ACCOUNTS, True),
    "first_deposit_export": (funnel_sql.FIRST_DEPOSIT_EXPORT, False),
    "registration_funnel_by_day": (funnel_sql.REGISTRATION_FUNNEL_BY_DAY, True),
    "deposits_by_provider_month": (funnel_sql.DEPOSITS_BY_PROVIDER_MONTH, True),
    "users_with_balance": (balances_sql.USERS_WITH_BALANCE, False),
    "balance_as_of": (balances_sql.BALANCE_AS_OF, False),
    "balance_snapshot": (balances_sql.BALANCE_SNAPSHOT, False),
    "balance_summary": (balances_sql.BALANCE_SUMMARY, True),
    "balance_month_change": (balances_sql.BALANCE_MONTH_CHANGE, False),
    "ip_geo_enrich": (geo_sql.IP_GEO_ENRICH, False),
    "ip_info_lookup": (geo_sql.IP_INFO_LOOKUP, True),
    "accounts_sharing_ip": (geo_sql.ACCOUNTS_SHARING_IP, True),
    "unfinished_regs_by_country": (geo_sql.UNFINISHED_REGS_BY_COUNTRY, True),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, mid_dir, duck_mid, name):
    sql, ordered = CASES[name]
    rows = assert_same_rows(getattr(P, name)(spark, mid_dir), duck_mid, sql, ordered=ordered)
    assert rows or name in MAY_BE_EMPTY


# The latest registration day need not hold an unfinished registration.
MAY_BE_EMPTY = {"incomplete_regs_today"}


@pytest.mark.parametrize("name", ["incomplete_regs_today", "incomplete_regs_total",
                                  "unverified_accounts"])
def test_registration_day_reports_for_an_earlier_day(spark, mid_dir, duck_mid, name):
    sql = getattr(funnel_sql, name.upper()).replace(funnel_sql._TODAY, "DATE '2026-05-20'")
    df = getattr(P, name)(spark, mid_dir, as_of="2026-05-20")
    rows = assert_same_rows(df, duck_mid, sql, ordered=True)
    assert rows and rows[0][0] != 0


def test_first_deposit_export_newest_account_first(spark, mid_dir):
    ids = [int(r[0]) for r in spark_rows(P.first_deposit_export(spark, mid_dir))]
    assert ids == sorted(ids, reverse=True)


def test_operator_chart_lists_follow_the_operator_table(spark, mid_dir, duck_mid):
    row = P.operator_chart_lists(spark, mid_dir).first()
    table = sorted(duck_mid.execute(CALLS_BY_OPERATOR).fetchall(), key=lambda r: int(r[0]))
    assert row["operators"] == ", ".join(str(int(r[0])) for r in table)
    assert row["in_list"] == ", ".join(str(r[1]) for r in table)
    assert row["out_list"] == ", ".join(str(r[2]) for r in table)
    assert row["missed_list"] == ", ".join(str(r[3]) for r in table)


def test_charts_page_lists_combine_both_parts(spark, mid_dir):
    page = P.charts_page_lists(spark, mid_dir).first()
    ops = P.operator_chart_lists(spark, mid_dir).first()
    regs = P.incomplete_regs_series(spark, mid_dir).first()
    assert page["operators"] == ops["operators"] and page["missed_list"] == ops["missed_list"]
    assert page["reg_days"] == regs["reg_days"] and page["reg_counts"] == regs["reg_counts"]
    assert page["operators"] and page["reg_days"]


@pytest.mark.parametrize("name", ["operator_chart_lists", "charts_page_lists"])
def test_chart_lists_match_sql(spark, mid_dir, duck_mid, name):
    from callstats.operators import calls_sql
    assert_same_rows(getattr(P, name)(spark, mid_dir), duck_mid, getattr(calls_sql, name.upper()))


def test_todays_registrations_page(spark, mid_dir):
    rows = P.incomplete_regs_today_page(spark, mid_dir, page="1", as_of="2026-05-20").collect()
    full = P.incomplete_regs_today(spark, mid_dir, as_of="2026-05-20").collect()
    assert [r.ID for r in rows] == [r.ID for r in full[:8]]
    assert rows[0].pages == -(-len(full) // 8)
