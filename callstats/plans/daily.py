"""Entry points of the nightly report, its files, its page and the lost-calls pages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from callstats.functions.clock import DEFAULT_FIRST_DAY, DEFAULT_SINCE
from callstats.operators import daily as D
from callstats.operators import dropped as R
from callstats.operators import present
from callstats.plans.defaults import report_as_of
from callstats.session import checkpoint_root
from callstats.sources import report_file, store
from callstats.plans import report_entry
from callstats.sources.tables import Tables


def _as_of(t: Tables, as_of):
    return report_as_of(t.queue_calls) if as_of is None else as_of


@report_entry
def daily_call_report(spark: SparkSession, tables_dir: str, as_of=None,
                      first_day=DEFAULT_FIRST_DAY) -> DataFrame:
    """Rows of the nightly report (``as_of`` defaults to the day after the last call day)."""
    t = Tables.of(spark, tables_dir)
    return D.daily_call_report(spark, t.queue_calls, t.agent_attempts, t.legs,
                               t.call_participants, t.party_info, as_of=_as_of(t, as_of),
                               first_day=first_day)


@report_entry
def daily_missed_rate(spark: SparkSession, tables_dir: str, as_of=None,
                      first_day=DEFAULT_FIRST_DAY) -> DataFrame:
    """Per-day missed share."""
    t = Tables.of(spark, tables_dir)
    return D.daily_missed_rate(spark, t.queue_calls, t.agent_attempts, as_of=_as_of(t, as_of),
                               first_day=first_day)


@report_entry
def run_nightly_job(spark: SparkSession, tables_dir: str, out_root: str, as_of=None,
                    first_day=DEFAULT_FIRST_DAY) -> dict[str, str]:
    """The nightly batch: publish the report CSV, then the three JSON series files.

    Tables are read with their declared schemas. The report is computed once:
    the series are derived from the published CSV, so file and charts always
    agree. Rerunning publishes an identical new version.
    """
    t = Tables.of(spark, tables_dir, strict=True)
    report = D.daily_call_report(spark, t.queue_calls, t.agent_attempts, t.legs,
                                 t.call_participants, t.party_info, as_of=_as_of(t, as_of),
                                 first_day=first_day)
    written = Observation("nightly_report")
    csv_path = report_file.write_report_csv(report, f"{out_root}/report", written)
    rows = written.get["rows"]
    report_rows = report_file.read_report_csv(spark, f"{out_root}/report")
    series = D.series_json(D.daily_call_series(report_rows)).coalesce(1)
    json_path = store.publish(series.select("series", "json"), f"{out_root}/series", "text",
                              partition_by=["series"])
    return {"report": csv_path, "series": json_path, "rows": rows}


def _scratch(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/callstats/{name}-{uuid.uuid4().hex[:12]}"


@report_entry
def daily_call_series_files(spark: SparkSession, tables_dir: str, as_of=None,
                            first_day=DEFAULT_FIRST_DAY, out_root: str | None = None) -> DataFrame:
    """Run the nightly job and return the published series as ``(series, epoch_ms, n)``.

    The rows are read back from the JSON files, so they show what the charts load.
    """
    out_root = out_root or _scratch(spark, "nightly")
    run_nightly_job(spark, tables_dir, out_root, as_of, first_day)
    files = store.read_current(spark, f"{out_root}/series", "text")
    pairs = F.from_json("value", "array<array<bigint>>")
    return (files.select("series", F.posexplode(pairs).alias("pos", "pair"))
            .select("series", F.col("pair")[0].alias("epoch_ms"), F.col("pair")[1].alias("n"))
            .orderBy("series", "epoch_ms"))


@report_entry
def daily_report_page(spark: SparkSession, tables_dir: str, page="1", as_of=None,
                      first_day=DEFAULT_FIRST_DAY, report_root: str | None = None) -> DataFrame:
    """Page ``page`` of the report file (runs the nightly job when no file is given)."""
    if report_root is None:
        out_root = _scratch(spark, "nightly")
        run_nightly_job(spark, tables_dir, out_root, as_of, first_day)
        report_root = f"{out_root}/report"
    rows = report_file.read_report_csv(spark, report_root)
    return present.page(rows, [("day", False)], page)


@report_entry
def dropped_calls_list(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Lost-calls list."""
    return R.dropped_calls_list(Tables.of(spark, tables_dir).agent_attempts, since)


@report_entry
def dropped_calls_page(spark: SparkSession, tables_dir: str, page="1", since=DEFAULT_SINCE) -> DataFrame:
    """One page of the lost-calls list."""
    rows = R.dropped_calls_list(Tables.of(spark, tables_dir).agent_attempts, since)
    return present.page(rows, [("id", False)], page)


@report_entry
def dropped_calls_with_caller(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Lost-calls list with caller numbers."""
    t = Tables.of(spark, tables_dir)
    return R.dropped_calls_with_caller(t.agent_attempts, t.queue_calls, since)


def busiest_call_id(agent_attempts: DataFrame) -> str:
    """The call with the most attempts (ties: smallest id text)."""
    row = (agent_attempts.groupBy("q_call_history_id").agg(F.count_distinct("id").alias("n"))
           .orderBy(F.desc("n"), "q_call_history_id").first())
    if row is None:
        raise ValueError("no attempts to pick a call from")
    return row["q_call_history_id"]


@report_entry
def dropped_call_detail(spark: SparkSession, tables_dir: str, call_id: str | None = None) -> DataFrame:
    """Detail of one call (defaults to the call with the most attempts)."""
    t = Tables.of(spark, tables_dir)
    call_id = busiest_call_id(t.agent_attempts) if call_id is None else call_id
    return R.dropped_call_detail(t.agent_attempts, t.queue_calls, call_id)


@report_entry
def daily_report_audit(spark: SparkSession, tables_dir: str, stored: DataFrame) -> DataFrame:
    """Figures of the daily report ``stored`` that no longer agree with the call tables."""
    first, last = stored.agg(F.min("day"), F.date_add(F.max("day"), 1)).first()
    if first is None:
        return D.report_differences(stored, stored)
    return D.report_differences(stored, daily_call_report(spark, tables_dir, as_of=last, first_day=first))
