"""Lost calls: unanswered agent attempts, their detail and callers.

``agent_attempts`` may hold exact copies of a row; every report takes each
attempt id once. Queue calls pass several queues, so one attempt can match
several queue rows by ``call_history_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstats.functions.clock import DEFAULT_SINCE, later_than, rounded_seconds
from callstats.operators.calls import POLL_EXPIRED, USER_REQUESTED, once_per_id

LIST_SOURCE_COLUMNS = ("ag_num", "time_start", "time_end", "ts_polling_ms", "reason_noanswerdesc",
                       "q_call_history_id")


def dropped_calls_list(agent_attempts: DataFrame, since=DEFAULT_SINCE, *,
                       strict_since: bool = False) -> DataFrame:
    """Poll-expired attempts of any date and caller-abandoned attempts since ``since``.

    As on the site, the date cut applies to the caller-abandoned reason only;
    ``strict_since`` applies it to both reasons. Newest id first.
    """
    reason = F.col("reason_noanswerdesc")
    cond = (reason == POLL_EXPIRED) | ((reason == USER_REQUESTED) & later_than("time_start", since))
    if strict_since:
        cond = reason.isin(POLL_EXPIRED, USER_REQUESTED) & later_than("time_start", since)
    return (once_per_id(agent_attempts.filter(cond), LIST_SOURCE_COLUMNS)
            .select("id", "ag_num", "time_start", "time_end",
                    rounded_seconds("ts_polling_ms").alias("ringing_s"),
                    reason.alias("reason"), "q_call_history_id")
            .orderBy(F.desc("id")))


def dropped_call_detail(agent_attempts: DataFrame, queue_calls: DataFrame, call_id: str) -> DataFrame:
    """Every attempt of one queue call, paired with each queue row of that call.

    ``call_id`` is matched exactly as a value. An attempt with no queue row
    appears once with null queue columns. Ordered by attempt id.
    """
    attempts = once_per_id(agent_attempts.filter(F.col("q_call_history_id") == F.lit(call_id)),
                           LIST_SOURCE_COLUMNS)
    queue = once_per_id(queue_calls.filter(F.col("call_history_id") == F.lit(call_id)),
                        ("call_history_id", "from_userpart")) \
        .select(F.col("call_history_id").alias("_chid"), F.col("id").alias("queue_call_id"),
                "from_userpart")
    return (attempts.join(queue, attempts["q_call_history_id"] == queue["_chid"], "left")
            .select(F.col("id").alias("attempt_id"), "ag_num", "time_start", "time_end",
                    rounded_seconds("ts_polling_ms").alias("ringing_s"),
                    F.col("reason_noanswerdesc").alias("reason"), "q_call_history_id",
                    "queue_call_id", "from_userpart")
            .orderBy("attempt_id", F.asc_nulls_first("queue_call_id")))


def dropped_calls_with_caller(agent_attempts: DataFrame, queue_calls: DataFrame,
                              since=DEFAULT_SINCE) -> DataFrame:
    """The lost-calls list with the caller number of the call's first queue row.

    Only queue rows of calls on the list are grouped, to one row per
    ``call_history_id`` (first id's caller, number of distinct ids), so the
    join key is unique on that side and other calls are not shuffled.
    """
    lost = dropped_calls_list(agent_attempts, since)
    calls = lost.select(F.col("q_call_history_id").alias("call_history_id")).distinct()
    per_call = (queue_calls.join(calls, "call_history_id", "left_semi")
                .groupBy(F.col("call_history_id").alias("q_call_history_id"))
                .agg(F.min_by(F.trim(F.col("from_userpart")), F.col("id")).alias("caller"),
                     F.count_distinct("id").alias("queue_rows")))
    return (lost.join(per_call, "q_call_history_id", "left")
            .select("id", "ag_num", "time_start", "reason", "q_call_history_id", "caller",
                    F.coalesce("queue_rows", F.lit(0)).cast("bigint").alias("queue_rows")))
