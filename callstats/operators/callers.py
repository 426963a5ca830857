"""Caller-level analytics: busiest callers, distinct callers, quantiles, callbacks, transfers.

Caller numbers are compared after removing outer blanks; null, empty and
``anonymous`` (any case) name no caller. One auto-dialler number can carry
a few percent of all calls, so every per-caller step aggregates map-side
first, and the callback lookup never pairs calls with callbacks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callstats.functions.clock import (DEFAULT_SINCE, LOCAL_OFFSET_HOURS, epoch_seconds, later_than,
                                       local_day, mean_seconds)
from callstats.functions.text import caller_key
from callstats.operators.calls import (EXCLUDED_OPERATORS, QUEUE_DAY_SHIFT, answered_incoming,
                                      once_per_id, prune_days, stored_bound)
from callstats.operators.legs import external_first_legs

IN_SHIFT = -LOCAL_OFFSET_HOURS


def top_callers(queue_calls: DataFrame, k: int = 20, since=DEFAULT_SINCE) -> DataFrame:
    """The ``k`` callers with the most queue calls since ``since``; ranks 1..k without gaps.

    Per-caller counts are a grouped aggregate; the top ``k`` is a top-k sort
    (each task keeps ``k`` rows), so no task sees all callers.
    """
    queue_calls = prune_days(queue_calls, after=stored_bound(since, IN_SHIFT), day_shift=QUEUE_DAY_SHIFT)
    rows = once_per_id(queue_calls.filter(later_than("time_start", since, IN_SHIFT)),
                       ("ts_servicing_ms", "from_userpart"))
    per_caller = (rows.select(caller_key("from_userpart").alias("caller"), "ts_servicing_ms")
                  .filter(F.col("caller").isNotNull())
                  .groupBy("caller")
                  .agg(F.count(F.lit(1)).alias("calls"),
                       F.count_if(F.col("ts_servicing_ms") > 0).alias("answered")))
    top = per_caller.orderBy(F.desc("calls"), "caller").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("calls"), "caller"))
    return top.select(rank.cast("int").alias("rank"), "caller", "calls", "answered").orderBy("rank")


def _calls_by_local_day(queue_calls: DataFrame) -> DataFrame:
    return once_per_id(queue_calls, ("time_start", "from_userpart")).select(
        local_day("time_start", IN_SHIFT).alias("day"),
        caller_key("from_userpart").alias("caller"))


def distinct_callers_by_day(queue_calls: DataFrame) -> DataFrame:
    """Per local day: queue calls and the exact number of distinct callers.

    Two grouped steps: (day, caller) first, then day. The first step is
    spread over callers, so a busy day is never counted by one task.
    """
    per_caller = _calls_by_local_day(queue_calls).groupBy("day", "caller") \
        .agg(F.count(F.lit(1)).alias("_n"))
    return (per_caller.groupBy("day")
            .agg(F.sum("_n").cast("bigint").alias("calls"), F.count("caller").alias("callers"))
            .orderBy("day"))


# Sketch size of the approximate distinct count (2^14 registers).
SKETCH_LG_K = 14


def distinct_callers_by_day_approx(queue_calls: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per local day: exact calls and approximate distinct callers from an HLL sketch.

    The sketch (``hll_sketch_agg``) is merged map-side, so each day costs a
    fixed-size state whatever the traffic. Small counts stay exact: the
    sketch lists its items until it holds many of them.
    """
    rows = _calls_by_local_day(queue_calls)
    return (rows.groupBy("day")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("caller", lg_k)).alias("callers_approx"))
            .orderBy("day"))


# Accuracy of the quantile sketches: rank error at most 1/1000 of the rows.
QUANTILE_ACCURACY = 1000


def queue_wait_quantiles_by_day(queue_calls: DataFrame) -> DataFrame:
    """Per local day: calls and approximate median and 90th percentile of IVR wait."""
    rows = once_per_id(queue_calls, ("time_start", "ts_waiting_ms")).select(local_day("time_start", IN_SHIFT).alias("day"),
                                           "ts_waiting_ms")
    q = F.percentile_approx("ts_waiting_ms", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("day").agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
            .select("day", "calls", F.col("_q")[0].cast("bigint").alias("wait_p50_ms"),
                    F.col("_q")[1].cast("bigint").alias("wait_p90_ms"))
            .orderBy("day"))


def talk_time_quantiles_by_operator(queue_calls: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Per operator: answered calls and approximate 50th, 90th and 99th talk percentiles."""
    rows = answered_incoming(queue_calls, since, excluded=EXCLUDED_OPERATORS,
                             columns=("to_dn", "ts_servicing_ms"))
    q = F.percentile_approx("ts_servicing_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (rows.groupBy(F.col("to_dn").alias("operator"))
            .agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
            .select("operator", "calls",
                    *[F.col("_q")[i].cast("bigint").alias(n)
                      for i, n in enumerate(["talk_p50_ms", "talk_p90_ms", "talk_p99_ms"])])
            .orderBy("operator"))


def call_transfer_chains(segments: DataFrame, participants: DataFrame, party: DataFrame) -> DataFrame:
    """Per call: legs, transfers, first source, last destination and the destination path.

    Parties are joined with left joins so a broken link gives a null number.
    A call's legs are few, so each call's list is built by one grouped
    aggregate on ``call_id``.
    """
    def dn_of(role: str) -> DataFrame:
        p = participants.select(F.col("id").alias(f"{role}_part_id"), "info_id")
        i = party.select(F.col("id").alias("info_id"), F.col("dn").alias(f"{role}_dn"))
        return p.join(i, "info_id", "left").drop("info_id")
    legs = (segments.select("id", "call_id", "seq_order", "start_time", "src_part_id", "dst_part_id")
            .join(dn_of("src"), "src_part_id", "left")
            .join(dn_of("dst"), "dst_part_id", "left"))
    ordered = F.array_sort(F.collect_list(F.struct("seq_order", "start_time", "id", "src_dn", "dst_dn")))
    return (legs.groupBy("call_id")
            .agg(F.count(F.lit(1)).cast("int").alias("legs"),
                 F.count_if(F.col("seq_order") > 1).cast("int").alias("transfers"),
                 ordered.alias("_legs"))
            .select("call_id", "legs", "transfers",
                    F.col("_legs")[0]["src_dn"].alias("first_src_dn"),
                    F.element_at("_legs", -1)["dst_dn"].alias("last_dst_dn"),
                    F.transform("_legs", lambda x: x["dst_dn"]).alias("path"),
                    F.col("_legs")[0]["start_time"].alias("started")))


# Width of the time slices the callback search is split into.
CALLBACK_SLICE_HOURS = 6
CALLBACK_WITHIN_HOURS = 24


def missed_callers_without_callback(queue_calls: DataFrame, segments: DataFrame,
                                    participants: DataFrame, party: DataFrame, *,
                                    within_hours: int = CALLBACK_WITHIN_HOURS,
                                    slice_hours: int = CALLBACK_SLICE_HOURS) -> DataFrame:
    """Unanswered calls, each with the first outgoing call back to the number within 24 h.

    An as-of lookup without pairing rows: calls and callbacks are merged
    into one stream keyed by (caller, time slice) and sorted by time; each
    call takes the earliest callback at or after it: sorted latest first, that
    is a running minimum, so a slice costs one pass. A callback is copied into every slice whose calls it can answer
    (its own and those up to ``within_hours`` earlier), so each slice is
    self-contained and a busy number is spread over many slices.
    """
    calls = (once_per_id(queue_calls.filter(F.col("ts_servicing_ms") == 0),
                         ("call_history_id", "from_userpart", "time_start"))
             .select(F.col("id").alias("queue_call_id"), "call_history_id",
                     caller_key("from_userpart").alias("caller"), "time_start")
             .filter(F.col("caller").isNotNull()))
    backs = (external_first_legs(segments, participants, party, first_leg_only=False)
             .select(F.trim(F.col("dst_caller_number")).alias("caller"),
                     F.col("start_time").alias("t")))
    slice_s = slice_hours * 3600
    span = -(-within_hours // slice_hours)

    def slice_of(ts):
        return F.floor(epoch_seconds(ts) / slice_s).cast("bigint")

    call_rows = calls.select("caller", slice_of(F.col("time_start")).alias("_slice"),
                             F.col("time_start").alias("t"), F.lit(0).alias("_kind"),
                             "queue_call_id", "call_history_id", "time_start")
    back_rows = backs.select("caller", F.explode(F.sequence(slice_of(F.col("t")) - span,
                                                             slice_of(F.col("t")))).alias("_slice"),
                             "t", F.lit(1).alias("_kind"),
                             F.lit(None).cast("bigint").alias("queue_call_id"),
                             F.lit(None).cast("string").alias("call_history_id"),
                             F.lit(None).cast("timestamp_ntz").alias("time_start"))
    merged = call_rows.unionByName(back_rows)
    ahead = (Window.partitionBy("caller", "_slice").orderBy(F.desc("t"), F.desc("_kind"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first_back = F.min(F.when(F.col("_kind") == 1, F.col("t"))).over(ahead)
    limit = F.col("time_start") + F.lit(dt.timedelta(hours=within_hours))
    found = (merged.withColumn("_next", first_back).filter(F.col("_kind") == 0)
             .withColumn("first_callback_at", F.when(F.col("_next") <= limit, F.col("_next"))))
    return found.select("queue_call_id", "call_history_id", "caller", "time_start",
                        F.col("first_callback_at").isNotNull().alias("called_back"),
                        "first_callback_at")



def queue_daily_figures(queue_calls: DataFrame) -> DataFrame:
    """Per queue and local day: calls offered, answered, unanswered, and mean IVR wait seconds.

    Each id once; ``unanswered`` counts rows with zero talk time (a null talk
    time is neither answered nor unanswered). One grouped aggregate after the
    de-duplication, so a busy queue is reduced map-side.
    """
    rows = once_per_id(queue_calls, ("q_num", "time_start", "ts_servicing_ms", "ts_waiting_ms"))
    return (rows.groupBy("q_num", local_day("time_start", IN_SHIFT).alias("day"))
            .agg(F.count(F.lit(1)).alias("offered"),
                 F.count_if(F.col("ts_servicing_ms") > 0).alias("answered"),
                 F.count_if(F.col("ts_servicing_ms") == 0).alias("unanswered"),
                 mean_seconds("ts_waiting_ms").alias("wait_s"))
            .orderBy("q_num", "day"))


# Wait within which an answered call counts as served in time.
DEFAULT_SERVICE_LEVEL_SECONDS = 20


def service_level_by_day(queue_calls: DataFrame, threshold_s: int = DEFAULT_SERVICE_LEVEL_SECONDS) -> DataFrame:
    """Per local day: answered calls, those answered within ``threshold_s`` of waiting, and their share.

    A caller waits through the IVR and the ringing until an agent answers.
    """
    rows = once_per_id(queue_calls.filter(F.col("ts_servicing_ms") > 0),
                       ("time_start", "ts_waiting_ms", "ts_polling_ms"))
    per_day = (rows.groupBy(local_day("time_start", IN_SHIFT).alias("day"))
               .agg(F.count(F.lit(1)).alias("answered"),
                    F.count_if(F.col("ts_waiting_ms") + F.col("ts_polling_ms") <= threshold_s * 1000).alias("in_time")))
    return (per_day.withColumn("service_level", F.col("in_time") / F.col("answered"))
            .orderBy("day"))


# Reasons an agent did not take a call, and the column each is counted in.
REASON_COLUMNS = (("Poll expired", "poll_expired"), ("User requested", "user_requested"),
                  ("Cancelled", "cancelled"), ("Rejected", "rejected"), ("Answered", "answered_elsewhere"))


def agent_attempt_reasons_by_day(agent_attempts: DataFrame) -> DataFrame:
    """Per agent extension and day: attempts by reason, plus those with another or no reason.

    Reasons become columns through conditional counts of one grouped
    aggregate (a fixed list, so no pivot pass is needed).
    """
    rows = once_per_id(agent_attempts, ("ag_num", "time_start", "reason_noanswerdesc"))
    reason = F.col("reason_noanswerdesc")
    known = [text for text, _ in REASON_COLUMNS]
    return (rows.groupBy(F.col("ag_num").alias("operator"), F.to_date("time_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 *[F.count_if(reason == text).alias(col) for text, col in REASON_COLUMNS],
                 F.count_if(reason.isNull() | ~reason.isin(*known)).alias("other"))
            .orderBy(F.asc_nulls_last("operator"), "day"))


# Upper bounds (seconds, exclusive) of the wait buckets of abandoned calls; the last is open.
ABANDON_BUCKETS = ((30, "under_30s"), (60, "from_30s_to_1m"), (120, "from_1m_to_2m"),
                   (300, "from_2m_to_5m"))


def abandoned_after_wait_by_day(queue_calls: DataFrame) -> DataFrame:
    """Per local day: unanswered queue calls by how long the caller waited (IVR plus ringing).

    Each id once; one grouped aggregate with a conditional count per bucket.
    """
    rows = once_per_id(queue_calls.filter(F.col("ts_servicing_ms") == 0),
                       ("time_start", "ts_waiting_ms", "ts_polling_ms"))
    wait_ms = F.col("ts_waiting_ms") + F.col("ts_polling_ms")
    counts, lower = [], None
    for upper, name in ABANDON_BUCKETS:
        below = wait_ms < upper * 1000
        counts.append(F.count_if(below if lower is None else (wait_ms >= lower * 1000) & below).alias(name))
        lower = upper
    counts.append(F.count_if(wait_ms >= lower * 1000).alias("from_5m"))
    return (rows.groupBy(local_day("time_start", IN_SHIFT).alias("day"))
            .agg(F.count(F.lit(1)).alias("unanswered"), *counts,
                 mean_seconds("ts_waiting_ms").alias("mean_ivr_s"))
            .orderBy("day"))
