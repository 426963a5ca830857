"""Reports kept current from arriving rows.

- lost calls: qualifying attempts appended once per id;
- unfinished registrations of the day: qualifying accounts appended once;
- latest balance per user: kept by Spark's own keyed state, which passes on the
  users of a batch only;
- operator table: counted rows stored by day, per-day operator counts
  replaced for touched days, totals summed on read.

Each is a ``foreachBatch`` step over a file-source stream; the steps are
idempotent, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callstats.functions.clock import DEFAULT_SINCE, LOCAL_OFFSET_HOURS, local_day
from callstats.operators import calls as C
from callstats.operators import dropped as R
from callstats.operators import funnel as U
from callstats.functions.money import major_units
from callstats.operators.balances import candidates, row_order
from callstats.sources import store
from callstats.sources.partitioned import PartitionedStore
from callstats.sources.tables import SCHEMAS
from callstats.streaming.daily import stream_tag
from callstats.streaming.facts import DayFacts, trigger_limit


def _source(spark: SparkSession, name: str, feed: str, files_per_trigger: int | None) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS[name]).options(**trigger_limit(files_per_trigger))
            .parquet(feed))


def _start(df: DataFrame, step, checkpoint: str, available_now: bool, processing_time: str | None,
           mode: str = "append"):
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).foreachBatch(step)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Lost calls --------------------------------------------------------------

LOST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("ag_num", T.StringType()),
    T.StructField("time_start", T.TimestampNTZType()), T.StructField("time_end", T.TimestampNTZType()),
    T.StructField("ringing_s", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("q_call_history_id", T.StringType()), T.StructField("day", T.DateType()),
])


def lost_calls_store(spark: SparkSession, root: str) -> DayFacts:
    return DayFacts(spark, root, LOST_SCHEMA, keys=("day", "id"))


def append_lost_calls(spark: SparkSession, attempts: DataFrame, root: str, since=DEFAULT_SINCE) -> list:
    """Append the attempts of one batch that enter the lost-calls list."""
    rows = R.dropped_calls_list(attempts, since).withColumn("day", F.to_date("time_start"))
    return lost_calls_store(spark, root).append_new(rows)


def start_lost_calls_stream(spark: SparkSession, feed: str, root: str, checkpoint: str, *,
                            since=DEFAULT_SINCE, files_per_trigger: int | None = None,
                            available_now: bool = True, processing_time: str | None = None):
    """Stream agent attempts from ``feed`` into the lost-calls table under ``root``."""
    src = _source(spark, "agent_attempts", feed, files_per_trigger)
    return _start(src, lambda df, _: append_lost_calls(spark, df, root, since), checkpoint,
                  available_now, processing_time)


def read_lost_calls(spark: SparkSession, root: str) -> DataFrame:
    return lost_calls_store(spark, root).read().drop("day")


# Unfinished registrations of the day ----------------------------------------

TODAY_SCHEMA = T.StructType([
    T.StructField("ID", T.LongType()), T.StructField("UserName", T.StringType()),
    T.StructField("EMail", T.StringType()), T.StructField("TelephoneNumber", T.LongType()),
    T.StructField("registered_local", T.TimestampNTZType()), T.StructField("day", T.DateType()),
])


def todays_regs_store(spark: SparkSession, root: str) -> DayFacts:
    return DayFacts(spark, root, TODAY_SCHEMA, keys=("day", "ID"))


def append_todays_regs(spark: SparkSession, accounts: DataFrame, root: str, as_of,
                       excluded_id=U.DEFAULT_EXCLUDED_ID) -> list:
    rows = U.incomplete_regs_today(accounts, as_of, excluded_id) \
        .withColumn("day", F.to_date("registered_local"))
    return todays_regs_store(spark, root).append_new(rows)


def start_todays_regs_stream(spark: SparkSession, feed: str, root: str, checkpoint: str, *, as_of,
                             excluded_id=U.DEFAULT_EXCLUDED_ID, files_per_trigger: int | None = None,
                             available_now: bool = True, processing_time: str | None = "5 minutes"):
    """Keep the day's unfinished registrations; refreshed every five minutes by default."""
    src = _source(spark, "accounts", feed, files_per_trigger)
    return _start(src, lambda df, _: append_todays_regs(spark, df, root, as_of, excluded_id),
                  checkpoint, available_now, processing_time)


def read_todays_regs(spark: SparkSession, root: str) -> DataFrame:
    return todays_regs_store(spark, root).read().drop("day")


# Latest balance per user ---------------------------------------------------

def latest_rows(rows: DataFrame) -> DataFrame:
    """Per user, the row with the greatest ``place`` (time, then id); works on streams and tables."""
    return rows.groupBy("UserID").agg(F.max_by("BeforeBalance", "place").alias("BeforeBalance"),
                                      F.max("DateCreated").alias("DateCreated"), F.max("place").alias("place"))


def _parts(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n.split("=")[1]) for n in store.list_names(spark, f"{root}/changes") if n.startswith("part="))


def append_changes(latest: DataFrame, root: str) -> None:
    """Add the users of one batch with their latest rows; a replayed batch adds equal rows, which change nothing."""
    number = max(_parts(latest.sparkSession, root), default=0) + 1
    latest.withColumn("part", F.lit(number)).write.mode("append").partitionBy("part").parquet(f"{root}/changes")


def _all_latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The last merged table and the changes since, before part ``before`` if given."""
    merged = store.latest_version(spark, f"{root}/merged")
    first = 0 if merged is None else int(merged.rsplit("-", 1)[1])
    numbers = [n for n in _parts(spark, root) if n >= first and (before is None or n < before)]
    found = [] if merged is None else [spark.read.parquet(merged)]
    if numbers:
        found.append(spark.read.parquet(f"{root}/changes").filter(F.col("part").isin(numbers)).drop("part"))
    return latest_rows(reduce(DataFrame.unionByName, found)) if found else None


def merge_changes(spark: SparkSession, root: str) -> None:
    """Bring the table down to one row per user, from time to time; the stream can go on.

    The newest part stays apart, since a batch may still be writing it.
    """
    numbers = _parts(spark, root)
    if len(numbers) > 1:
        store.publish(_all_latest(spark, root, numbers[-1]), f"{root}/merged", tag=str(numbers[-1]))


def start_latest_balance_stream(spark: SparkSession, feed: str, root: str, checkpoint: str, *,
                                files_per_trigger: int | None = None, available_now: bool = True,
                                processing_time: str | None = None):
    """Keep each user's latest balance (ties: larger id), also when rows arrive out of order."""
    rows = candidates(_source(spark, "user_transactions", feed, files_per_trigger), lo=None)
    return _start(latest_rows(rows.withColumn("place", row_order())), lambda df, _: append_changes(df, root), checkpoint,
                  available_now, processing_time, mode="update")


def read_latest_balances(spark: SparkSession, root: str) -> DataFrame:
    rows = _all_latest(spark, root)
    if rows is None:
        rows = spark.createDataFrame([], "UserID long, BeforeBalance long, DateCreated timestamp_ntz")
    return rows.select("UserID", major_units("BeforeBalance").alias("balance"),
                       F.col("DateCreated").alias("last_date"))


# Operator table -------------------------------------------------------------

OPERATOR_FACT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("operator", T.StringType()), T.StructField("day", T.DateType()),
])
OPERATOR_DAY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("operator", T.StringType()),
    T.StructField("in_calls", T.LongType()), T.StructField("out_calls", T.LongType()),
    T.StructField("missed_calls", T.LongType()),
])


def operator_rows(queue_calls, agent_attempts, segments, participants, party,
                  since=DEFAULT_SINCE) -> DataFrame:
    """Rows counted by the operator table, tagged and dated by their own stored time."""
    inc = queue_calls.filter((F.col("ts_servicing_ms") != 0) & F.col("to_dn").isNotNull()
                             & ~F.col("to_dn").isin(*C.EXCLUDED_OPERATORS)
                             & C.later_than("time_start", since, C.IN_SHIFT))
    missed = agent_attempts.filter(C.missed_condition("dropped") & F.col("ag_num").isNotNull()
                                   & ~F.col("ag_num").isin(*C.EXCLUDED_OPERATORS)
                                   & C.later_than("time_start", since))
    out = C.outgoing_external(segments, participants, party, since)
    return (inc.select(F.lit("in").alias("kind"), "id", F.col("to_dn").alias("operator"),
                       local_day("time_start", -LOCAL_OFFSET_HOURS).alias("day"))
            .unionByName(out.select(F.lit("out").alias("kind"), F.col("leg_id").alias("id"),
                                    F.col("src_dn").alias("operator"),
                                    local_day("start_time", LOCAL_OFFSET_HOURS).alias("day")))
            .unionByName(missed.select(F.lit("missed").alias("kind"), "id",
                                       F.col("ag_num").alias("operator"),
                                       F.to_date("time_start").alias("day"))))


class OperatorCounts:
    """Counted operator rows by day, and per-day operator counts kept up to date.

    A merge stores the batch's new rows and adds their counts to the kept
    counts of the days they fall on; each counts run is tagged with its
    batch, so a replayed batch adds nothing twice.
    """

    COUNTS = ("in_calls", "out_calls", "missed_calls")

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.facts = DayFacts(spark, f"{self.root}/facts", OPERATOR_FACT_SCHEMA, keys=("kind", "day", "id"))
        self.counts = PartitionedStore(spark, f"{self.root}/counts", "day", OPERATOR_DAY_SCHEMA)

    def merge(self, rows: DataFrame, batch_id) -> list:
        """Store one batch's counted rows and add them to the kept counts; return touched days."""
        rows = rows.persist()
        fresh = self.facts.fresh(rows)
        try:
            touched = [r["day"] for r in fresh.select("day").distinct().collect()]
            rows.unpersist()
            if touched and not self.counts.has_version(str(batch_id)):
                delta = (fresh.groupBy("day", "operator")
                         .agg(F.count_if(F.col("kind") == "in").alias("in_calls"),
                              F.count_if(F.col("kind") == "out").alias("out_calls"),
                              F.count_if(F.col("kind") == "missed").alias("missed_calls")))
                both = self.counts.read(touched).unionByName(delta)
                summed = both.groupBy("day", "operator").agg(
                    *[F.sum(c).cast("bigint").alias(c) for c in self.COUNTS])
                self.counts.replace(summed, touched, tag=str(batch_id))
            if touched:
                self.facts.append(fresh)
            return touched
        finally:
            fresh.unpersist()

    def table(self, how: str = "inner") -> DataFrame:
        """The operator table from the kept counts (``how='inner'``: all three present)."""
        totals = (self.counts.read().groupBy("operator")
                  .agg(*[F.sum(c).cast("bigint").alias(c)
                         for c in ("in_calls", "out_calls", "missed_calls")]))
        if how == "inner":
            totals = totals.filter((F.col("in_calls") > 0) & (F.col("out_calls") > 0)
                                   & (F.col("missed_calls") > 0))
        return totals.orderBy("operator")


def start_operator_stream(spark: SparkSession, feeds: dict[str, str], participants: DataFrame,
                          party: DataFrame, root: str, checkpoint: str, *, since=DEFAULT_SINCE,
                          files_per_trigger: int | None = None, available_now: bool = True,
                          processing_time: str | None = None):
    """Keep the operator table from three fact feeds unioned into one stream."""
    rows = operator_rows(_source(spark, "queue_calls", feeds["queue_calls"], files_per_trigger),
                         _source(spark, "agent_attempts", feeds["agent_attempts"], files_per_trigger),
                         _source(spark, "call_segments", feeds["call_segments"], files_per_trigger),
                         participants, party, since)
    counts = OperatorCounts(spark, root)
    tag = stream_tag(checkpoint)
    return _start(rows, lambda df, epoch: counts.merge(df, f"{tag}e{epoch}"), checkpoint,
                  available_now, processing_time)

