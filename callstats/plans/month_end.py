"""The month-end balance job: snapshots and summaries for a list of month ends.

All dates come from one pass over the transactions (see
``balances_at_dates``); the per-(user, date) grid is checkpointed to the
shared checkpoint folder so the snapshot files and the summaries are both
derived from it without a second pass. Each snapshot date is one CSV
partition of a ``PartitionedStore``: a run replaces exactly the dates it
covers, leaves other dates as they were, and readers see either the old or
the new rows of a date, never a mix.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from callstats.functions.clock import DEFAULT_BALANCE_LO, to_date
from callstats.operators import balances as B
from callstats.plans.defaults import last_complete_month_end, month_ends_until
from callstats.session import checkpoint_root
from callstats.sources import store
from callstats.sources.partitioned import PartitionedStore
from callstats.plans import report_entry
from callstats.sources.tables import Tables

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()), T.StructField("UserID", T.LongType()),
    T.StructField("balance", T.DecimalType(20, 4)), T.StructField("last_date", T.TimestampNTZType()),
])
SUMMARY_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()), T.StructField("month_label", T.StringType()),
    T.StructField("users_found", T.LongType()), T.StructField("nonzero_rows", T.LongType()),
    T.StructField("filtered_out", T.LongType()), T.StructField("last_user", T.LongType()),
])
CSV_OPTIONS = {"header": "false", "dateFormat": "yyyy-MM-dd",
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def snapshot_store(spark: SparkSession, out_root: str) -> PartitionedStore:
    """One CSV per snapshot date: user, balance, last date."""
    return PartitionedStore(spark, f"{out_root}/snapshots", "snapshot_date", SNAPSHOT_SCHEMA, "csv",
                            single_files=True, **CSV_OPTIONS)


def summary_store(spark: SparkSession, out_root: str) -> PartitionedStore:
    return PartitionedStore(spark, f"{out_root}/summaries", "snapshot_date", SUMMARY_SCHEMA)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``checkpoint()`` at the shared folder named by ``spark.checkpoint.dir``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


@report_entry
def run_month_end_job(spark: SparkSession, tables_dir: str, out_root: str, month_ends=None,
                      lo=DEFAULT_BALANCE_LO) -> dict:
    """Write the snapshot CSV and summary of every month end; return summaries and run time.

    ``month_ends`` defaults to the seven month ends up to the last complete one.
    """
    started = time.monotonic()
    tx = Tables.of(spark, tables_dir, strict=True).user_transactions
    dates = sorted({to_date(d) for d in (month_ends or month_ends_until(last_complete_month_end(tx)))})
    ensure_checkpoint_dir(spark)
    grid = B.balances_at_dates(tx, dates, lo).checkpoint()
    tag = uuid.uuid4().hex[:12]
    snapshot_store(spark, out_root).replace(B.snapshots_from_grid(grid), dates, tag)
    summaries = B.summaries_from_grid(grid, dates)
    summary_store(spark, out_root).replace(summaries, dates, tag)
    seconds = time.monotonic() - started
    log = spark.createDataFrame([(tag, [d.isoformat() for d in dates], float(seconds))],
                                "run string, month_ends array<string>, seconds double")
    store.publish(log.coalesce(1), f"{out_root}/runs", "json", tag=tag)
    return {"run": tag, "month_ends": dates, "seconds": seconds,
            "summaries": [r.asDict() for r in summary_store(spark, out_root).read(dates)
                          .orderBy("snapshot_date").collect()]}


def stored_snapshots(spark: SparkSession, out_root: str) -> DataFrame:
    """The current snapshot rows of every stored date."""
    return snapshot_store(spark, out_root).read()


def stored_summaries(spark: SparkSession, out_root: str) -> DataFrame:
    return summary_store(spark, out_root).read().orderBy("snapshot_date")


@report_entry
def month_end_balance_files(spark: SparkSession, tables_dir: str, month_ends=None,
                            lo=DEFAULT_BALANCE_LO, out_root: str | None = None) -> DataFrame:
    """Run the month-end job and return the snapshot rows read back from its CSV files."""
    out_root = out_root or f"{checkpoint_root(spark)}/callstats/month-end-{uuid.uuid4().hex[:12]}"
    run_month_end_job(spark, tables_dir, out_root, month_ends, lo)
    return stored_snapshots(spark, out_root).select(*SNAPSHOT_SCHEMA.fieldNames())


@report_entry
def month_end_summaries(spark: SparkSession, tables_dir: str, month_ends=None,
                        lo=DEFAULT_BALANCE_LO) -> DataFrame:
    """The summary of every month end, computed without writing files."""
    tx = Tables.of(spark, tables_dir).user_transactions
    dates = month_ends or month_ends_until(last_complete_month_end(tx))
    return B.month_end_summaries(tx, dates, lo)

