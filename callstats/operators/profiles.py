"""Whole customers: account, money and calls of each in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstats.functions.money import major_units
from callstats.functions.text import phone_digits
from callstats.operators.balances import row_order
from callstats.operators.geo import registration_ip, with_geo


def calls_by_number(call_rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """Per phone number of ``numbers``: calls, those answered, and when the last one came.

    A call can have several rows; it is answered if one of them is.
    """
    rows = call_rows.select(phone_digits("from_userpart").alias("number"), "call_history_id", "time_start",
                            F.coalesce(F.col("ts_servicing_ms") > 0, F.lit(False)).alias("answered"))
    calls = rows.join(numbers, "number", "left_semi").groupBy("number", "call_history_id").agg(
        F.max("time_start").alias("at"), F.max("answered").alias("answered"))
    return calls.groupBy("number").agg(F.count("*").alias("calls"), F.count_if("answered").alias("answered_calls"),
                                       F.max("at").alias("last_call_at"))


def customer_profiles(accounts: DataFrame, geo_ranges: DataFrame, first_deposits: DataFrame, user_transactions: DataFrame,
                      call_rows: DataFrame) -> DataFrame:
    """One row per account with its country, first deposit, balance and calls.

    Money and calls are reduced to a row per account or number before they
    meet the accounts. Accounts that share a number share its calls.
    """
    phone = F.when(F.col("TelephoneNumber") != 0, F.col("TelephoneNumber").cast("string")).alias("number")
    people = with_geo(registration_ip(accounts), geo_ranges).select(
        "ID", "UserName", "TelephoneNumber", "StatusID", "DateRegistered", "country", phone)
    paid = first_deposits.filter(F.col("Date").isNotNull() & (F.col("DepositAmount") != 0)).groupBy(
        F.col("userid").alias("ID")).agg(F.min("Date").alias("first_deposit_at"))
    last = F.max_by("BeforeBalance", F.when(F.col("BeforeBalance").isNotNull(), row_order()))
    money = user_transactions.groupBy(F.col("UserID").alias("ID")).agg(F.count("*").alias("transactions"), last.alias("last"))
    calls = calls_by_number(call_rows, people.select("number").dropna())
    none = F.lit(0).cast("long")
    return people.join(paid, "ID", "left").join(money, "ID", "left").join(calls, "number", "left").select(
        "ID", "UserName", "TelephoneNumber", "StatusID", "DateRegistered", "country", "first_deposit_at",
        F.coalesce("transactions", none).alias("transactions"), major_units("last").alias("balance"),
        F.coalesce("calls", none).alias("calls"), F.coalesce("answered_calls", none).alias("answered_calls"), "last_call_at")
