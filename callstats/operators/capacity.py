"""How many lines and operators the call centre needs."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callstats.functions.clock import LOCAL_OFFSET_HOURS, iso_weekday, shifted
from callstats.operators.calls import once_per_id
from callstats.operators.legs import DN_EXTERNAL_LINE


def line_peak_load_by_day(segments: DataFrame, participants: DataFrame, party: DataFrame) -> DataFrame:
    """Per outside line and local day: most channels held at one moment, and when first.

    A participant on a line holds a channel from its first leg until the last leg
    of its call ends. Each stay is cut at midnight; starts and ends are summed
    per moment, and a running sum over one line's day gives the channels held.
    """
    joined = (segments.select(F.explode(F.array("src_part_id", "dst_part_id")).alias("id"), "start_time")
              .groupBy("id").agg(F.min("start_time").alias("start")))
    ended = segments.groupBy("call_id").agg(F.max("end_time").alias("end"))
    lines = party.filter(F.col("dn_type") == DN_EXTERNAL_LINE).select(F.col("id").alias("info_id"), F.col("dn").alias("line"))
    stays = (participants.select("id", "call_id", "info_id").join(lines, "info_id").join(joined, "id").join(ended, "call_id")
             .filter(F.col("end") > F.col("start"))
             .select("line", shifted("start", LOCAL_OFFSET_HOURS).alias("start"), shifted("end", LOCAL_OFFSET_HOURS).alias("end")))
    last_day = F.to_date(F.col("end") - F.lit(dt.timedelta(microseconds=1)))
    daily = stays.withColumn("day", F.explode(F.sequence(F.to_date("start"), last_day)))
    begins = F.greatest("start", F.col("day").cast("timestamp_ntz"))
    moments = daily.select("line", "day", F.explode(F.array(
        F.struct(begins.alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("m"))
    steps = (moments.groupBy("line", "day", F.col("m.at").alias("at")).agg(F.sum("m.step").alias("step")))
    held = F.sum("step").over(Window.partitionBy("line", "day").orderBy("at"))
    top = (steps.withColumn("held", held).groupBy("line", "day")
           .agg(F.min(F.struct((-F.col("held")).alias("minus"), "at")).alias("top")))
    return (top.select("line", "day", (-F.col("top.minus")).alias("peak"), F.col("top.at").alias("peak_at"))
            .orderBy("line", "day"))


def operators_for(load: float | None, hold_s: float | None, wait_s: float, target: float) -> int | None:
    """Fewest operators that answer the share ``target`` of callers within ``wait_s`` (Erlang C).

    ``load`` is the mean number of calls in progress. The chance that all are
    busy is built up one operator at a time, which stays exact for large loads.
    """
    if load is None or hold_s is None:
        return None
    blocked, n = 1.0, 0
    while True:
        n += 1
        blocked = load * blocked / (n + load * blocked)
        if n > load:
            waits = n * blocked / (n - load * (1 - blocked))
            if 1 - waits * math.exp(-(n - load) * wait_s / hold_s) >= target:
                return n


def operators_needed_by_hour(queue_calls: DataFrame, *, wait_s: float = 20, target: float = 0.8) -> DataFrame:
    """Per local weekday and hour: calls an hour, load, and the operators to staff.

    The table is reduced to at most 168 rows before anything is ranked or
    passed to Python.
    """
    local = shifted("time_start", -LOCAL_OFFSET_HOURS)
    talked = F.col("ts_servicing_ms") > 0
    hours = (once_per_id(queue_calls, ("time_start", "ts_servicing_ms"))
             .groupBy(iso_weekday(local).alias("weekday"), F.hour(local).cast("int").alias("hour"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(talked, F.col("ts_servicing_ms"))).alias("ms"),
                  F.count_if(talked).alias("answered"), F.to_date(F.min(local)).alias("lo"), F.to_date(F.max(local)).alias("hi")))
    everything = Window.partitionBy()
    first, last = F.min("lo").over(everything), F.max("hi").over(everything)
    known = hours.select("weekday", "hour", "n", first.alias("first"), last.alias("last"),
                         F.try_divide(F.sum("ms").over(everything), F.sum("answered").over(everything) * 1000).alias("hold_s"))
    offset = F.pmod(F.col("weekday") - iso_weekday("first"), F.lit(7))
    dates = F.floor((F.datediff("last", "first") - offset) / 7) + 1
    loads = (known.withColumn("calls_per_hour", F.col("n") / dates)
             .withColumn("load", F.col("calls_per_hour") * F.col("hold_s") / 3600))
    staffed = F.udf(lambda load, hold: operators_for(load, hold, wait_s, target), "int")
    return (loads.select("weekday", "hour", "calls_per_hour", "load", staffed("load", "hold_s").alias("operators"))
            .orderBy("weekday", "hour"))
