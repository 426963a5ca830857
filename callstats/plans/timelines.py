"""Entry points of the reports that follow customers, operators and the exchange through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callstats.operators import timelines
from callstats.plans import report_entry
from callstats.sources.tables import Tables


@report_entry
def balance_chain_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances that do not follow from the movements before them: missing or altered transactions."""
    return timelines.balance_chain_audit(Tables.of(spark, tables_dir).user_transactions)


@report_entry
def deposits_after_calls(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """The conversation before each customer's first deposit, and its operator."""
    t = Tables.of(spark, tables_dir)
    return timelines.deposits_after_calls(t.first_deposits, t.accounts, t.all_incoming(), days=days)


@report_entry
def silent_periods(spark: SparkSession, tables_dir: str, min_expected: float = 10) -> DataFrame:
    """Times in which the exchange logged no call although several were to be expected."""
    return timelines.silent_periods(Tables.of(spark, tables_dir).queue_calls, min_expected=min_expected)


@report_entry
def operator_work_sessions(spark: SparkSession, tables_dir: str, gap_min: float = 60) -> DataFrame:
    """When each operator worked, and how much of it was spent on calls."""
    t = Tables.of(spark, tables_dir)
    return timelines.operator_work_sessions(t.queue_calls, t.call_segments, t.call_participants, t.party_info, gap_min=gap_min)
