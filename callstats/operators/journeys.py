"""Whole incoming calls: their way through the queues, and callers who ring again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callstats.functions.clock import LOCAL_OFFSET_HOURS, epoch_seconds, local_day, shifted
from callstats.functions.text import caller_key
from callstats.operators.calls import once_per_id

IN_SHIFT = -LOCAL_OFFSET_HOURS
REPEAT_SLICE_S = 3600


def call_journeys(queue_calls: DataFrame, agent_attempts: DataFrame) -> DataFrame:
    """One row per call: queues in order, waiting and talk time, outcome and agents tried.

    A call's queue rows are its few passes through queues, so they fit one
    array. Attempts are counted per agent first, so a call with many attempts
    is reduced before the join.
    """
    rows = once_per_id(queue_calls, ("call_history_id", "q_num", "time_start", "ts_waiting_ms",
                                     "ts_polling_ms", "ts_servicing_ms", "to_dn"))
    passes = F.sort_array(F.collect_list(F.struct("time_start", "id", "q_num", "ts_servicing_ms", "to_dn")))
    calls = rows.groupBy("call_history_id").agg(
        passes.alias("_passes"),
        F.sum(F.col("ts_waiting_ms") + F.col("ts_polling_ms")).alias("waited_ms"),
        F.sum(F.coalesce("ts_servicing_ms", F.lit(0))).alias("talk_ms"))
    agents = (once_per_id(agent_attempts, ("q_call_history_id", "ag_num"))
              .groupBy("q_call_history_id", "ag_num").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("q_call_history_id").agg(F.sum("n").alias("attempts"), F.count("ag_num").alias("agents")))
    taken = F.filter("_passes", lambda p: p["ts_servicing_ms"] > 0)
    started = F.col("_passes")[0]["time_start"]
    return (calls.join(agents, calls["call_history_id"] == agents["q_call_history_id"], "left")
            .select("call_history_id", F.to_date(shifted(started, IN_SHIFT)).alias("day"), started.alias("started"),
                    F.transform("_passes", lambda p: p["q_num"]).alias("queues"), "waited_ms", "talk_ms",
                    (F.size(taken) > 0).alias("answered"), F.get(taken, F.lit(0))["to_dn"].alias("operator"),
                    F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                    F.coalesce("agents", F.lit(0)).cast("bigint").alias("agents")))


def attempts_without_call(agent_attempts: DataFrame, queue_calls: DataFrame) -> DataFrame:
    """Attempts whose call is in no queue row, each row once."""
    known = queue_calls.select("call_history_id")
    return (agent_attempts.join(known, agent_attempts["q_call_history_id"] == known["call_history_id"], "left_anti")
            .distinct())


def repeat_callers_by_day(call_rows: DataFrame, *, within_s: int = 3600) -> DataFrame:
    """Per local day: callers with an unanswered call, and those who rang again within ``within_s``.

    Rows of one ``call_history_id`` are one call, with the start and caller of
    its first row; it is unanswered when every row has a talk time of 0.
    Each caller's start times are kept once and cut into slices; a start is also
    copied into the slices before it that it can follow up, so the next start is
    one step away and a busy number is spread over many slices.
    """
    first = F.min(F.struct("time_start", "id", "from_userpart")).alias("first")
    silent = F.coalesce(F.col("ts_servicing_ms") == 0, F.lit(False))
    calls = call_rows.groupBy("call_history_id").agg(first, F.bool_and(silent).alias("unanswered"))
    starts = (calls.select(caller_key("first.from_userpart").alias("caller"),
                           F.col("first.time_start").alias("t"), "unanswered")
              .filter(F.col("caller").isNotNull())
              .groupBy("caller", "t").agg(F.bool_or("unanswered").alias("unanswered")))
    own = F.floor(epoch_seconds("t") / REPEAT_SLICE_S)
    ahead = -(-within_s // REPEAT_SLICE_S)
    sliced = starts.withColumn("own", own).withColumn("slice", F.explode(F.sequence(F.col("own") - ahead, F.col("own"))))
    following = F.lead("t").over(Window.partitionBy("caller", "slice").orderBy("t"))
    again = F.coalesce(following <= F.col("t") + F.lit(dt.timedelta(seconds=within_s)), F.lit(False))
    return (sliced.withColumn("again", again).filter("slice = own and unanswered")
            .groupBy(local_day("t", IN_SHIFT).alias("day"), "caller").agg(F.bool_or("again").alias("again"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("unanswered_callers"),
                                F.count_if("again").alias("repeat_callers"))
            .orderBy("day"))
