"""Continuous loads of raw call rows into tables stored by day.

A file-source stream (declared schema, bounded files per trigger) feeds a
``foreachBatch`` step that checks every new file's schema against the
declared one, adds the day column and appends only ids not stored yet (see
``DayFacts``). The stream's checkpoint records which files were taken, so
after a stop the next start continues with the files that arrived since;
a micro-batch replayed after a failure appends nothing twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callstats.functions.clock import LOCAL_OFFSET_HOURS, local_day
from callstats.sources.tables import SCHEMAS, check_schema
from callstats.streaming.facts import DayFacts, trigger_limit

#: File footers that are read at the same time.
FOOTERS_AT_ONCE = 32
# How each raw table is dated in its stored form.
DAY_OF = {
    "queue_calls": lambda: local_day("time_start", -LOCAL_OFFSET_HOURS),
    "agent_attempts": lambda: F.to_date("time_start"),
}


def stored_schema(name: str) -> T.StructType:
    return T.StructType(SCHEMAS[name].fields + [T.StructField("day", T.DateType())])


def ingest_store(spark: SparkSession, name: str, table_root: str) -> DayFacts:
    return DayFacts(spark, table_root, stored_schema(name), keys=("day", "id"))


def check_batch_files(spark: SparkSession, files: list[str], name: str) -> None:
    """Raise when a file of a batch does not carry exactly the declared columns and types."""
    def check(path: str) -> None:
        check_schema(spark.read.parquet(path).schema, SCHEMAS[name], f"{name} file {path}")

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        list(pool.map(check, files))


def ingest_batch(spark: SparkSession, name: str, batch: DataFrame, table_root: str, *,
                 check_files: bool = True) -> list:
    """Append one batch of raw ``name`` rows to the stored table; return the touched days."""
    table = ingest_store(spark, name, table_root)
    rows = batch.withColumn("day", DAY_OF[name]())
    touched, files = table.extent(rows, F.col("_metadata.file_path") if check_files else None)
    check_batch_files(spark, files, name)
    return table.append_new(rows, touched)


def start_ingest_stream(spark: SparkSession, name: str, feed: str, table_root: str, checkpoint: str, *,
                        files_per_trigger: int | None = None, available_now: bool = True,
                        processing_time: str | None = None):
    """Start the continuous load of ``name`` files arriving in ``feed``."""
    source = (spark.readStream.schema(SCHEMAS[name]).options(**trigger_limit(files_per_trigger))
              .parquet(feed).select("*", "_metadata"))
    writer = (source.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: ingest_batch(spark, name, df, table_root)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, name: str, table_root: str) -> DataFrame:
    """The stored table: one row per id with its day."""
    return ingest_store(spark, name, table_root).read()


def compact_ingested(spark: SparkSession, name: str, table_root: str, target_bytes: int = 128 << 20, *,
                     session_only: bool = False) -> DataFrame:
    """Merge the small files of a continuous load; one row per stored day of the table as it is then.

    day, calls (rows), talk_ms (null taken as 0), and the data files that a
    reader opens for the day before and after. For tables with ``ts_servicing_ms``.
    """
    table = ingest_store(spark, name, table_root)
    count = lambda when: table.files().groupBy("day").agg(F.count("*").alias(f"files_{when}"))
    # Fixed before the merge: one row per day.
    before = spark.createDataFrame(count("before").collect(), "day date, files_before long")
    table.compact(target_bytes, session_only=session_only)
    figures = table.read().groupBy("day").agg(
        F.count("*").alias("calls"), F.sum(F.coalesce("ts_servicing_ms", F.lit(0))).cast("long").alias("talk_ms"))
    return (figures.join(F.broadcast(before), "day", "left").join(F.broadcast(count("after")), "day")
            .select("day", "calls", "talk_ms", "files_before", "files_after"))
