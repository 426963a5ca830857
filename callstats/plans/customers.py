"""Entry points of the funnel, balance and IP reports: ``(spark, tables_dir, **parameters)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstats.functions.clock import DEFAULT_BALANCE_LO, DEFAULT_SINCE, LOCAL_OFFSET_HOURS, shifted
from callstats.functions.text import blank_to_null, ipv4_number
from callstats.operators import balances as B
from callstats.operators import funnel as U
from callstats.operators import geo as G
from callstats.operators import members
from callstats.operators.calls import calls_by_operator as operator_table
from callstats.operators.present import joined_list
from callstats.plans.defaults import last_complete_month_end, month_ends_until
from callstats.plans import report_entry
from callstats.sources.tables import Tables


def local_today(accounts: DataFrame) -> dt.date:
    """The latest local registration day: "today" of the registrations page."""
    row = accounts.agg(F.max(F.to_date(shifted("DateRegistered", LOCAL_OFFSET_HOURS))).alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError("no accounts to derive the current day from")
    return row["d"]


@report_entry
def incomplete_regs_by_day(spark: SparkSession, tables_dir: str,
                           excluded_id=U.DEFAULT_EXCLUDED_ID) -> DataFrame:
    """Unfinished registrations per local day."""
    return U.incomplete_regs_by_day(Tables.of(spark, tables_dir).accounts, excluded_id)


@report_entry
def incomplete_regs_series(spark: SparkSession, tables_dir: str,
                           excluded_id=U.DEFAULT_EXCLUDED_ID) -> DataFrame:
    """Chart texts of unfinished registrations."""
    return U.incomplete_regs_series(Tables.of(spark, tables_dir).accounts, excluded_id)


@report_entry
def incomplete_regs_today(spark: SparkSession, tables_dir: str, as_of=None,
                          excluded_id=U.DEFAULT_EXCLUDED_ID) -> DataFrame:
    """Unfinished registrations of the local day ``as_of`` (default: the latest one)."""
    acc = Tables.of(spark, tables_dir).accounts
    return U.incomplete_regs_today(acc, local_today(acc) if as_of is None else as_of, excluded_id)


@report_entry
def incomplete_regs_today_page(spark: SparkSession, tables_dir: str, page="1", as_of=None,
                               excluded_id=U.DEFAULT_EXCLUDED_ID) -> DataFrame:
    """One page of eight rows of the day's unfinished registrations, newest account first."""
    from callstats.operators.present import page as page_of
    acc = Tables.of(spark, tables_dir).accounts
    rows = U.incomplete_regs_today(acc, local_today(acc) if as_of is None else as_of, excluded_id)
    return page_of(rows, [("ID", False)], page)


@report_entry
def incomplete_regs_total(spark: SparkSession, tables_dir: str, as_of=None,
                          excluded_id=U.DEFAULT_EXCLUDED_ID) -> DataFrame:
    """Count of the day's unfinished registrations."""
    acc = Tables.of(spark, tables_dir).accounts
    return U.incomplete_regs_total(acc, local_today(acc) if as_of is None else as_of, excluded_id)


@report_entry
def unverified_accounts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Unverified accounts of the last seven days before ``as_of`` (default: latest local day)."""
    acc = Tables.of(spark, tables_dir).accounts
    return U.unverified_accounts(acc, local_today(acc) if as_of is None else as_of)


@report_entry
def first_deposit_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BI export of unverified customers with a first deposit."""
    t = Tables.of(spark, tables_dir)
    return U.first_deposit_export(t.accounts, t.first_deposits, t.payment_providers, t.deposit_channels)


@report_entry
def registration_funnel_by_day(spark: SparkSession, tables_dir: str,
                               excluded_id=U.DEFAULT_EXCLUDED_ID) -> DataFrame:
    """Per local registration day funnel."""
    t = Tables.of(spark, tables_dir)
    return U.registration_funnel_by_day(t.accounts, t.first_deposits, excluded_id)


@report_entry
def deposits_by_provider_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First deposits per local month, provider and channel."""
    t = Tables.of(spark, tables_dir)
    return U.deposits_by_provider_month(t.first_deposits, t.payment_providers, t.deposit_channels)


@report_entry
def operator_chart_lists(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Four comma-joined lists of the operator table, ordered by operator number."""
    t = Tables.of(spark, tables_dir)
    ops = operator_table(t.queue_calls, t.agent_attempts, t.legs, t.call_participants,
                         t.party_info, since)
    return chart_lists(ops)


def chart_lists(ops: DataFrame) -> DataFrame:
    """One row of lists from an operator table (one item per operator)."""
    num = F.col("operator").cast("int")
    return ops.agg(joined_list(num, num, tie=F.col("operator")).alias("operators"),
                   joined_list(F.col("in_calls"), num, tie=F.col("operator")).alias("in_list"),
                   joined_list(F.col("out_calls"), num, tie=F.col("operator")).alias("out_list"),
                   joined_list(F.col("missed_calls"), num, tie=F.col("operator")).alias("missed_list"))


@report_entry
def charts_page_lists(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE,
                      excluded_id=U.DEFAULT_EXCLUDED_ID) -> DataFrame:
    """The whole charts page in one row: operator lists and registration lists.

    The operator table is computed once; both parts are aggregated from one
    union, so the row is built without joining one-row tables.
    """
    t = Tables.of(spark, tables_dir)
    ops = operator_table(t.queue_calls, t.agent_attempts, t.legs, t.call_participants,
                         t.party_info, since)
    regs = U.incomplete_regs_by_day(t.accounts, excluded_id)
    both = (ops.select("operator", F.col("operator").cast("int").alias("op"), "in_calls", "out_calls",
                       "missed_calls", F.lit(None).cast("date").alias("day"),
                       F.lit(None).cast("bigint").alias("n"))
            .unionByName(regs.select(F.lit(None).cast("string").alias("operator"),
                                     F.lit(None).cast("int").alias("op"),
                                     F.lit(None).cast("bigint").alias("in_calls"),
                                     F.lit(None).cast("bigint").alias("out_calls"),
                                     F.lit(None).cast("bigint").alias("missed_calls"), "day", "n")))
    op, day = F.col("op"), F.col("day")
    is_op, is_day = op.isNotNull(), day.isNotNull()
    return both.agg(
        joined_list(op, op, is_op, F.col("operator")).alias("operators"),
        joined_list(F.col("in_calls"), op, is_op, F.col("operator")).alias("in_list"),
        joined_list(F.col("out_calls"), op, is_op, F.col("operator")).alias("out_list"),
        joined_list(F.col("missed_calls"), op, is_op, F.col("operator")).alias("missed_list"),
        joined_list(F.date_format(day, "yyyyMMdd"), day, is_day).alias("reg_days"),
        joined_list(F.col("n"), day, is_day).alias("reg_counts"))


def _hi(t: Tables, hi):
    return last_complete_month_end(t.user_transactions) if hi is None else hi


@report_entry
def users_with_balance(spark: SparkSession, tables_dir: str, hi=None, lo=DEFAULT_BALANCE_LO) -> DataFrame:
    """Users with a non-zero balance in ``[lo, hi]`` (``hi`` defaults to the last complete month end)."""
    t = Tables.of(spark, tables_dir)
    return B.users_with_balance(t.user_transactions, lo, hi=_hi(t, hi))


@report_entry
def balance_as_of(spark: SparkSession, tables_dir: str, hi=None, lo=DEFAULT_BALANCE_LO) -> DataFrame:
    """Per user balance as of ``hi``."""
    t = Tables.of(spark, tables_dir)
    return B.balance_as_of(t.user_transactions, lo, hi=_hi(t, hi))


@report_entry
def balance_snapshot(spark: SparkSession, tables_dir: str, hi=None, lo=DEFAULT_BALANCE_LO) -> DataFrame:
    """Month-end balance list."""
    t = Tables.of(spark, tables_dir)
    return B.balance_snapshot(t.user_transactions, lo, hi=_hi(t, hi))


@report_entry
def balance_summary(spark: SparkSession, tables_dir: str, hi=None, lo=DEFAULT_BALANCE_LO) -> DataFrame:
    """One-line month-end summary."""
    t = Tables.of(spark, tables_dir)
    return B.balance_summary(t.user_transactions, lo, hi=_hi(t, hi))


def _month_ends(t: Tables, month_ends):
    return month_ends_until(last_complete_month_end(t.user_transactions)) if month_ends is None else month_ends


@report_entry
def balance_month_change(spark: SparkSession, tables_dir: str, month_ends=None,
                         lo=DEFAULT_BALANCE_LO) -> DataFrame:
    """Per user and month end, balance change (default: the last seven complete month ends)."""
    t = Tables.of(spark, tables_dir)
    return B.balance_month_change(t.user_transactions, _month_ends(t, month_ends), lo)


@report_entry
def ip_geo_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geo columns for each account's registration address."""
    t = Tables.of(spark, tables_dir)
    return G.ip_geo_enrich(t.accounts, t.geo_ranges)


def sample_ip(accounts: DataFrame) -> str:
    """The registration address of the newest account that has a valid one."""
    ip = blank_to_null("RegistrationIP")
    row = (accounts.filter(ipv4_number(ip).isNotNull())
           .agg(F.max_by(ip, F.col("ID")).alias("ip")).first())
    return row["ip"] if row is not None and row["ip"] is not None else ""


@report_entry
def ip_info_lookup(spark: SparkSession, tables_dir: str, ip_text: str | None = None) -> DataFrame:
    """Look up one address (default: the newest account's registration address)."""
    t = Tables.of(spark, tables_dir)
    ip_text = sample_ip(t.accounts) if ip_text is None else ip_text
    return G.ip_info_lookup(t.geo_ranges, ip_text)


@report_entry
def accounts_sharing_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration addresses shared by several accounts."""
    return G.accounts_sharing_ip(Tables.of(spark, tables_dir).accounts)


@report_entry
def unfinished_regs_by_country(spark: SparkSession, tables_dir: str,
                               excluded_id=U.DEFAULT_EXCLUDED_ID) -> DataFrame:
    """Unfinished registrations per country of the registration address."""
    t = Tables.of(spark, tables_dir)
    return G.unfinished_regs_by_country(t.accounts, t.geo_ranges, U.unfinished(excluded_id))


@report_entry
def registration_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts of each registration month that still move money, month by month."""
    t = Tables.of(spark, tables_dir)
    return members.registration_cohorts(t.accounts, t.user_transactions)


@report_entry
def linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts joined by shared e-mail addresses or phone numbers."""
    return members.linked_accounts(Tables.of(spark, tables_dir).accounts)


@report_entry
def registration_contact_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfinished registrations with the calls their owners made since."""
    t = Tables.of(spark, tables_dir)
    return members.registration_contact_list(t.accounts, t.all_incoming())
