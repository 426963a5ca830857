"""The daily call figures kept up to date from arriving rows.

Arriving queue calls, legs and attempts are dated by the day whose open
window holds them (as in the nightly report) and stored by day; the counts and
sums of those not stored before are added to the kept totals of their days.
Used for batch merges (late or newly arrived rows) and for the streaming form,
so both always agree with the nightly report over the same rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callstats.functions.clock import DEFAULT_FIRST_DAY
from callstats.operators import daily as D
from callstats.sources import store
from callstats.sources.tables import SCHEMAS
from callstats.streaming.facts import DayFacts, trigger_limit

FACT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("ts_servicing_ms", T.LongType()), T.StructField("ts_waiting_ms", T.LongType()),
    T.StructField("ts_polling_ms", T.LongType()), T.StructField("day", T.DateType()),
])
# Kept per day: counts and millisecond sums, so arriving rows add to them exactly.
TOTALS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("in_calls", T.LongType()),
    T.StructField("talk_ms", T.LongType()), T.StructField("ivr_ms", T.LongType()),
    T.StructField("ringing_ms", T.LongType()), T.StructField("out_calls", T.LongType()),
    T.StructField("missed_calls", T.LongType()),
])
COUNT_COLUMNS = ("in_calls", "talk_ms", "ivr_ms", "ringing_ms", "out_calls", "missed_calls")


def counted_rows(queue_calls: DataFrame | None, agent_attempts: DataFrame | None,
                 segments: DataFrame | None, participants: DataFrame, party: DataFrame) -> DataFrame:
    """All rows that count in the daily report, tagged by kind and dated (batch or stream)."""
    parts = []
    none = F.lit(None).cast("bigint")
    if queue_calls is not None:
        parts.append(D.incoming_day_rows(queue_calls).select(
            F.lit("in").alias("kind"), "id", "ts_servicing_ms", "ts_waiting_ms", "ts_polling_ms", "day"))
    if segments is not None:
        parts.append(D.outgoing_day_rows(segments, participants, party).select(
            F.lit("out").alias("kind"), "id", none.alias("ts_servicing_ms"),
            none.alias("ts_waiting_ms"), none.alias("ts_polling_ms"), "day"))
    if agent_attempts is not None:
        parts.append(D.missed_day_rows(agent_attempts).select(
            F.lit("missed").alias("kind"), "id", none.alias("ts_servicing_ms"),
            none.alias("ts_waiting_ms"), none.alias("ts_polling_ms"), "day"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def totals_of(facts: DataFrame) -> DataFrame:
    """Per day counts and millisecond sums of counted rows (each kind and id once per day)."""
    is_in = F.col("kind") == "in"
    return (facts.groupBy("day")
            .agg(F.count_if(is_in).alias("in_calls"),
                 F.sum(F.when(is_in, F.col("ts_servicing_ms"))).alias("talk_ms"),
                 F.sum(F.when(is_in, F.col("ts_waiting_ms"))).alias("ivr_ms"),
                 F.sum(F.when(is_in, F.col("ts_polling_ms"))).alias("ringing_ms"),
                 F.count_if(F.col("kind") == "out").alias("out_calls"),
                 F.count_if(F.col("kind") == "missed").alias("missed_calls"))
            .select(*TOTALS_SCHEMA.fieldNames()))


def _mean_s(total_ms: str) -> F.Column:
    """Whole seconds of a mean, halves up, from a millisecond sum and the call count."""
    return F.expr(f"CASE WHEN in_calls > 0 THEN ({total_ms} + 500 * in_calls) div (1000 * in_calls) END")


class DailyFigures:
    """Stored counted rows plus kept per-day totals under ``root``.

    A merge stores the batch's new rows and adds their per-day totals to the
    kept ones, so its cost follows the batch, not the days it touches. Each
    totals version is tagged with its batch: a batch whose totals are already
    published adds nothing again when replayed, and its rows are then only
    stored (each key once).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.facts = DayFacts(spark, f"{self.root}/facts", FACT_SCHEMA, keys=("kind", "day", "id"))

    def _totals_root(self) -> str:
        return f"{self.root}/totals"

    def merged(self, batch_id) -> bool:
        """Whether the totals of ``batch_id`` are published."""
        suffix = f"-{batch_id}"
        root = self._totals_root()
        return any(name.endswith(suffix) and store.exists(self.spark, f"{root}/{name}/{store.SUCCESS}")
                   for name in store.list_names(self.spark, root))

    def totals(self) -> DataFrame:
        current = store.read_current(self.spark, self._totals_root(), schema=TOTALS_SCHEMA)
        return current if current is not None else self.spark.createDataFrame([], TOTALS_SCHEMA)

    def figures(self) -> DataFrame:
        """Per-day figures of all days with counted rows: counts and mean seconds."""
        return self.totals().select("day", "in_calls", _mean_s("talk_ms").alias("talk_s"),
                                    _mean_s("ivr_ms").alias("ivr_s"),
                                    _mean_s("ringing_ms").alias("ringing_s"),
                                    "out_calls", "missed_calls")

    def merge(self, rows: DataFrame, batch_id) -> bool:
        """Store the counted ``rows`` of one batch and add them to the kept totals.

        ``batch_id`` must name the batch the same way on every replay (an
        upsert batch name, or a stream's checkpoint-stable epoch tag).
        Returns whether the totals changed.
        """
        rows = rows.persist()
        fresh = self.facts.fresh(rows)
        try:
            found = fresh.count()
            rows.unpersist()
            if not found:
                return False
            changed = not self.merged(batch_id)
            if changed:
                both = self.totals().unionByName(totals_of(fresh))
                summed = both.groupBy("day").agg(*[F.sum(c).cast("bigint").alias(c)
                                                   for c in COUNT_COLUMNS])
                store.publish(summed.coalesce(1), self._totals_root(), tag=str(batch_id))
            self.facts.append(fresh)
            return changed
        finally:
            fresh.unpersist()

    def report(self, first_day=DEFAULT_FIRST_DAY, *, as_of) -> DataFrame:
        """The nightly report from the kept figures: every calendar day, newest first."""
        cal = D.report_calendar(self.spark, first_day, as_of)
        fig = self.figures()
        counts = ("in_calls", "out_calls", "missed_calls")
        return (cal.join(fig, "day", "left")
                .select("day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) if c in counts
                                 else F.col(c) for c in ("in_calls", "talk_s", "ivr_s", "ringing_s",
                                                         "out_calls", "missed_calls")])
                .orderBy(F.desc("day")))


def merge_batch(spark: SparkSession, root: str, queue_calls, agent_attempts, segments,
                participants, party, batch_id) -> bool:
    """Merge one batch of raw rows into the kept daily figures under ``root``."""
    rows = counted_rows(queue_calls, agent_attempts, segments, participants, party)
    return DailyFigures(spark, root).merge(rows, batch_id)


def stream_tag(checkpoint: str) -> str:
    """A short name of a stream, stable across restarts on the same checkpoint."""
    return "s" + hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:10]


def start_daily_stream(spark: SparkSession, feeds: dict[str, str], participants: DataFrame,
                       party: DataFrame, root: str, checkpoint: str, *,
                       files_per_trigger: int | None = None, available_now: bool = True,
                       processing_time: str | None = None):
    """Start the stream keeping the daily figures from three fact feeds.

    ``feeds`` maps ``queue_calls``, ``agent_attempts`` and ``call_segments``
    to folders of arriving Parquet files. The three feeds are unioned into
    one stream of counted rows so one micro-batch step merges them all.
    """
    def source(name):
        return (spark.readStream.schema(SCHEMAS[name]).options(**trigger_limit(files_per_trigger))
                .parquet(feeds[name]))
    rows = counted_rows(source("queue_calls"), source("agent_attempts"), source("call_segments"),
                        participants, party)
    figures = DailyFigures(spark, root)
    tag = stream_tag(checkpoint)
    writer = (rows.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: figures.merge(df, f"{tag}e{epoch}")))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

