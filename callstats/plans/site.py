"""The site's pages and exports as functions: one call per request or per run.

Each page returns the DataFrames it shows; the four chart lists come from
one operator table in one aggregate, so it is computed once per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callstats.functions.clock import DEFAULT_SINCE
from callstats.operators import calls as C
from callstats.operators import dropped as R
from callstats.operators import funnel as U
from callstats.operators import geo as G
from callstats.operators.present import page
from callstats.plans.customers import chart_lists, local_today
from callstats.sources import store
from callstats.plans import report_entry
from callstats.sources.tables import Tables


@report_entry
def home_page(spark: SparkSession, tables_dir, since=DEFAULT_SINCE) -> dict[str, DataFrame]:
    """The operator table and the named weekday table."""
    t = Tables.of(spark, tables_dir)
    facts = (t.queue_calls, t.agent_attempts, t.legs, t.call_participants, t.party_info)
    return {"operators": C.calls_by_operator(*facts, since),
            "weekdays": C.calls_by_weekday_named(*facts, since)}


@report_entry
def charts_page(spark: SparkSession, tables_dir, since=DEFAULT_SINCE,
                excluded_id=U.DEFAULT_EXCLUDED_ID) -> dict[str, DataFrame]:
    """Chart lists of the operator table and of unfinished registrations per day."""
    t = Tables.of(spark, tables_dir)
    ops = C.calls_by_operator(t.queue_calls, t.agent_attempts, t.legs,
                              t.call_participants, t.party_info, since)
    return {"operator_lists": chart_lists(ops),
            "registration_lists": U.incomplete_regs_series(t.accounts, excluded_id)}


@report_entry
def lost_calls_page(spark: SparkSession, tables_dir, page_text="1", since=DEFAULT_SINCE) -> DataFrame:
    """One page of eight lost calls, newest first."""
    return page(R.dropped_calls_list(Tables.of(spark, tables_dir).agent_attempts, since),
                [("id", False)], page_text)


@report_entry
def call_detail_page(spark: SparkSession, tables_dir, call_id: str) -> DataFrame:
    """Every unanswered attempt of one queue call, with the caller's number."""
    t = Tables.of(spark, tables_dir)
    return R.dropped_call_detail(t.agent_attempts, t.queue_calls, call_id)


@report_entry
def registrations_page(spark: SparkSession, tables_dir, page_text="1", as_of=None,
                       excluded_id=U.DEFAULT_EXCLUDED_ID) -> dict[str, DataFrame]:
    """One page of the day's unfinished registrations and their total for the title."""
    acc = Tables.of(spark, tables_dir).accounts
    day = local_today(acc) if as_of is None else as_of
    return {"page": page(U.incomplete_regs_today(acc, day, excluded_id), [("ID", False)], page_text),
            "total": U.incomplete_regs_total(acc, day, excluded_id)}


@report_entry
def ip_page(spark: SparkSession, tables_dir, ip_text: str) -> DataFrame:
    """Provider and location of one typed-in address."""
    return G.ip_info_lookup(Tables.of(spark, tables_dir).geo_ranges, ip_text)


@report_entry
def run_first_deposit_export(spark: SparkSession, tables_dir, out_root: str) -> str:
    """Publish the BI export of first deposits as CSV with a header, replacing the previous one."""
    t = Tables.of(spark, tables_dir, strict=True)
    rows = U.first_deposit_export(t.accounts, t.first_deposits, t.payment_providers, t.deposit_channels)
    return store.publish(rows, f"{out_root}/first_deposit_export", "csv", header="true",
                         timestampNTZFormat="yyyy-MM-dd HH:mm:ss")
