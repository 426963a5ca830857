"""Entry points of whole-call reports and of line and staff planning."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from callstats.operators import capacity, journeys
from callstats.plans import report_entry
from callstats.session import checkpoint_root
from callstats.sources import store
from callstats.sources.tables import Tables


@report_entry
def run_call_journeys(spark: SparkSession, tables_dir: str, out_root: str) -> dict[str, str]:
    """Publish whole calls by local day, and the attempts that belong to no call."""
    t = Tables.of(spark, tables_dir)
    return {"table": store.publish(journeys.call_journeys(t.queue_calls, t.agent_attempts),
                                   f"{out_root}/call_journeys", partition_by=["day"]),
            "unmatched": store.publish(journeys.attempts_without_call(t.agent_attempts, t.queue_calls),
                                       f"{out_root}/attempts_without_call")}


def call_journeys(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Build the table of whole calls and return it as stored."""
    out_root = out_root or f"{checkpoint_root(spark)}/callstats/journeys-{uuid.uuid4().hex[:12]}"
    run_call_journeys(spark, tables_dir, out_root)
    return store.read_current(spark, f"{out_root}/call_journeys").select(
        "call_history_id", "day", "started", "queues", "waited_ms", "talk_ms", "answered", "operator",
        "attempts", "agents")


@report_entry
def repeat_callers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Callers who rang again within an hour after an unanswered call, per local day."""
    return journeys.repeat_callers_by_day(Tables.of(spark, tables_dir).all_incoming())


@report_entry
def line_peak_load_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most channels held at once on each outside line, per local day."""
    t = Tables.of(spark, tables_dir)
    return capacity.line_peak_load_by_day(t.call_segments, t.call_participants, t.party_info)


@report_entry
def operators_needed_by_hour(spark: SparkSession, tables_dir: str, wait_s: float = 20, target: float = 0.8) -> DataFrame:
    """Operators to staff per weekday and hour."""
    return capacity.operators_needed_by_hour(Tables.of(spark, tables_dir).queue_calls, wait_s=wait_s, target=target)
