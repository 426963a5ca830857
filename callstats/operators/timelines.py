"""Reports that follow customers, operators and the exchange through time.

Each puts rows in order and looks at what came before. Orders are cut by day
(see ``callstats.operators.sweep``), so the busiest account, operator or phone number
does not decide how long a report takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callstats.functions.money import major_units
from callstats.functions.text import phone_digits
from callstats.operators.calls import EXCLUDED_OPERATORS, once_per_id
from callstats.operators.legs import DN_EXTENSION
from callstats.operators.sweep import last_row_before, running_before

WEEK_HOURS = 168


def balance_chain_audit(user_transactions: DataFrame) -> DataFrame:
    """Balances that do not follow from the user's movements since the last known balance.

    A balance less all movements before it stays the same along a sound chain,
    so each known balance is compared with the one before by that difference.
    """
    order, day = ["DateCreated", "id"], F.to_date("DateCreated")
    rows = user_transactions.select("id", "UserID", "DateCreated", "BeforeBalance", "Amount")
    rows = running_before(rows, ["UserID"], order, day, moved=("sum", "Amount"))
    rows = rows.withColumn("moved", F.coalesce("moved", F.lit(0))).withColumn("base", F.col("BeforeBalance") - F.col("moved"))
    rows = running_before(rows, ["UserID"], order, day, last_base=("last", "base")).filter("base != last_base")
    expected = F.col("last_base") + F.col("moved")
    return rows.select("id", "UserID", "DateCreated", major_units(expected).alias("expected"),
                       major_units("BeforeBalance").alias("balance"),
                       major_units(F.col("BeforeBalance") - expected).alias("difference"))


def deposits_after_calls(first_deposits: DataFrame, accounts: DataFrame, call_rows: DataFrame, *, days: int = 30) -> DataFrame:
    """Each customer's first deposit with the last conversation in the ``days`` before it.

    Conversations belong to a customer by phone number. Only those of numbers
    with a deposit are put in order.
    """
    first = F.min(F.struct(F.col("Date").alias("at"), (-F.col("DepositAmount")).alias("less")))
    paid = first_deposits.filter(F.col("Date").isNotNull() & (F.col("DepositAmount") != 0)).groupBy("userid").agg(first.alias("f"))
    phones = accounts.filter(F.col("TelephoneNumber") != 0).select(
        F.col("ID").alias("userid"), F.col("TelephoneNumber").cast("string").alias("number")).distinct()
    paid = paid.select("userid", "f.at", (-F.col("f.less")).alias("amount")).join(phones, "userid", "left")
    talks = call_rows.filter(F.col("ts_servicing_ms") > 0).select(
        phone_digits("from_userpart").alias("number"), F.col("time_start").alias("at"), "id", "call_history_id",
        F.col("to_dn").alias("operator")).join(paid.select("number"), "number", "left_semi")
    found = last_row_before(paid, talks, "at", F.to_date, keys=("number",), tie="id")
    recent = F.col("row.at") >= F.col("at") - F.make_interval(hours=F.lit(24 * days))
    found = found.filter(recent).select(F.col("number").alias("_number"), F.col("at").alias("_at"), "row")
    return paid.join(found, (F.col("number") == F.col("_number")) & (F.col("at") == F.col("_at")), "left").select(
        "userid", F.col("at").alias("deposited_at"), major_units("amount").alias("amount"), "row.call_history_id",
        "row.operator", F.col("row.at").alias("called_at"))


def _seconds(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", *[F.col(c) if isinstance(c, str) else c for c in (start, end)]) / 1_000_000


def silent_periods(queue_calls: DataFrame, *, min_expected: float = 10) -> DataFrame:
    """Times without any call in which ``min_expected`` or more were to be expected.

    The week's usual calls are added up from Monday on, so what was to be
    expected between two calls is the difference of two sums, however long
    the silence.
    """
    calls = once_per_id(queue_calls, ("time_start",))
    slot = (F.weekday("time_start") * 24 + F.hour("time_start")).alias("slot")
    span = calls.agg(F.date_trunc("hour", F.min("time_start")).alias("first"), F.date_trunc("hour", F.max("time_start")).alias("last"))
    hours = (_seconds("first", "last") / 3600 + 1).cast("long")
    span = span.select((F.weekday("first") * 24 + F.hour("first")).alias("first_slot"), hours.alias("hours"))
    week = queue_calls.sparkSession.range(WEEK_HOURS).select(F.col("id").cast("int").alias("slot"))
    week = week.join(calls.groupBy(slot).count(), "slot", "left").join(F.broadcast(span))
    times = F.expr(f"hours div {WEEK_HOURS}") + (F.pmod(F.col("slot") - F.col("first_slot"), F.lit(WEEK_HOURS))
                                                < F.col("hours") % WEEK_HOURS).cast("int")
    week = week.select("slot", F.coalesce(F.try_divide("count", times), F.lit(0.0)).alias("usual"))
    before = F.sum("usual").over(Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    week = week.select("slot", "usual", F.coalesce(before, F.lit(0.0)).alias("earlier"),
                       F.sum("usual").over(Window.partitionBy()).alias("whole"))
    at = F.col("time_start")
    marks = calls.select("time_start").distinct().withColumn("slot", slot).join(F.broadcast(week), "slot").select(
        "time_start", "whole", F.floor(F.datediff(F.to_date(at), F.lit("1970-01-05").cast("date")) / 7).alias("week"),
        (F.col("earlier") + F.col("usual") * _seconds(F.date_trunc("hour", at), at) / 3600).alias("due"))
    gaps = running_before(marks, [], ["time_start"], F.to_date(at), silent_from=("last", "time_start"),
                          last_week=("last", "week"), last_due=("last", "due"))
    expected = F.col("whole") * (F.col("week") - F.col("last_week")) + F.col("due") - F.col("last_due")
    return gaps.select("silent_from", F.col("time_start").alias("silent_to"), expected.alias("expected")).filter(
        F.col("expected") >= min_expected)


def busy_times(queue_calls: DataFrame, segments: DataFrame, participants: DataFrame, party: DataFrame) -> DataFrame:
    """(operator, start, end) of talks on queue calls and of call legs, each once."""
    answered = F.timestamp_add("MILLISECOND", F.col("ts_waiting_ms") + F.col("ts_polling_ms"), F.col("time_start"))
    talks = queue_calls.filter(F.col("ts_servicing_ms") > 0).select(
        F.col("to_dn").alias("operator"), answered.alias("start"), "ts_servicing_ms")
    talks = talks.select("operator", "start", F.timestamp_add("MILLISECOND", "ts_servicing_ms", "start").alias("end"))
    people = participants.select(F.col("id").alias("part"), "info_id").join(
        party.filter(F.col("dn_type") == DN_EXTENSION).select(F.col("id").alias("info_id"), F.col("dn").alias("operator")), "info_id")
    legs = segments.select(F.explode(F.array("src_part_id", "dst_part_id")).alias("part"),
                           F.col("start_time").alias("start"), F.col("end_time").alias("end"))
    rows = talks.unionByName(legs.join(people, "part").select("operator", "start", "end"))
    return rows.filter(~F.col("operator").isin(*EXCLUDED_OPERATORS) & (F.col("end") > F.col("start"))).distinct()


def operator_work_sessions(queue_calls: DataFrame, segments: DataFrame, participants: DataFrame, party: DataFrame, *,
                           gap_min: float = 60) -> DataFrame:
    """When each operator worked: busy times with gaps of at most ``gap_min`` minutes, and the share spent on calls.

    Times that overlap count once: each adds what lies past the latest end before it.
    """
    order, day = ["start", "end"], F.to_date("start")
    rows = running_before(busy_times(queue_calls, segments, participants, party), ["operator"], order, day, reached=("max", "end"))
    gap = _seconds("reached", "start")
    rows = rows.withColumn("opens", F.when(F.coalesce(gap > 60 * gap_min, F.lit(True)), F.col("start")))
    rows = running_before(rows, ["operator"], order, day, opened=("last", "opens"))
    added = F.greatest(_seconds(F.greatest("start", "reached"), "end"), F.lit(0.0))
    found = rows.groupBy("operator", F.coalesce("opens", "opened").alias("started")).agg(
        F.max("end").alias("ended"), F.sum(added).alias("busy_s"))
    return found.select("*", (F.col("busy_s") / _seconds("started", "ended")).alias("busy_share"))
