"""Erase the personal data of customers from the stored customer and call tables.

Rows stay, so all counts stay as they are; only names, addresses and numbers
go. A phone number is erased from the call tables when no remaining account has
it. Each table is written as a new version in one scan, so one run should erase
all customers who asked since the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callstats.functions.text import phone_digits
from callstats.sources import store
from callstats.sources.scratch import saved

#: What an account loses.
PERSONAL = ("UserName", "EMail", "TelephoneNumber", "BirthDate", "RegistrationIP")
#: Per call table: the column with the number, what it becomes, and the display name, which becomes null.
CALL_TABLES = {"queue_calls": ("from_userpart", None, "from_displayname"),
               "hotline_calls": ("from_userpart", None, "from_displayname"),
               "party_info": ("caller_number", "", "display_name")}


def numbers_to_erase(accounts: DataFrame, ids: DataFrame) -> DataFrame:
    """Phone numbers (as digits) that only accounts in ``ids`` have; null and 0 are no numbers."""
    asked = accounts.join(ids.select("ID").distinct().withColumn("__asked", F.lit(True)), "ID", "left")
    number = F.col("TelephoneNumber")
    return (asked.filter(number.isNotNull() & (number != 0)).groupBy(number.cast("string").alias("number"))
            .agg(F.bool_and(F.coalesce("__asked", F.lit(False))).alias("gone")).filter("gone").select("number"))


def mark_rows(table: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """``table`` with ``__erase``: whether ``key`` is in the one column of ``wanted``, whose values are distinct."""
    name = wanted.columns[0]
    found = wanted.select(F.col(name).alias("__key"))
    return table.join(found, key == F.col("__key"), "left").withColumn("__erase", F.col("__key").isNotNull()).drop("__key")


def replaced_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of the four tables that are no longer read but may still hold erased data."""
    return [v for name in (*CALL_TABLES, "accounts") for v in store.versions(spark, f"{root}/{name}")[:-1]]


def erase_customers(spark: SparkSession, root: str, ids: DataFrame) -> tuple[DataFrame, list[str]]:
    """Erase the accounts ``ids`` (column ID) from the tables stored under ``root``.

    Returns the rows concerned (source, row_id, copies) and the replaced folders,
    for deletion by the storage's owner. Numbers are found through the accounts,
    which are therefore written last: after a stop midway, the next run finds
    whatever is left. A table without anything to erase is not written again.
    """
    accounts = store.read_current(spark, f"{root}/accounts")
    ids = saved(ids.select("ID").distinct(), "ids")
    numbers = saved(numbers_to_erase(accounts, ids), "numbers")
    concerned = []

    def rewrite(name: str, marked: DataFrame, row_id: str, filled: Column, values: dict[str, Column]) -> None:
        rows = saved(marked.filter("__erase").groupBy(F.col(row_id).alias("row_id"))
                     .agg(F.count("*").alias("copies"), F.bool_or(filled).alias("filled")), "concerned")
        concerned.append(rows.select(F.lit(name).alias("source"), "row_id", "copies"))
        if not rows.filter("filled").isEmpty():
            cleaned = marked.withColumns({c: F.when(F.col("__erase"), v).otherwise(F.col(c)) for c, v in values.items()})
            store.publish(cleaned.drop("__erase"), f"{root}/{name}")

    for name, (number, blank, display) in CALL_TABLES.items():
        table = store.read_current(spark, f"{root}/{name}")
        values = {number: F.lit(blank).cast("string"), display: F.lit(None).cast("string")}
        rewrite(name, mark_rows(table, phone_digits(number), numbers), "id", F.lit(True), values)
    filled = F.coalesce(*[F.col(c).cast("string") for c in PERSONAL]).isNotNull()
    values = {c: F.lit(None).cast(accounts.schema[c].dataType) for c in PERSONAL}
    rewrite("accounts", mark_rows(accounts, F.col("ID"), ids), "ID", filled, values)

    found = concerned[0]
    for rows in concerned[1:]:
        found = found.unionByName(rows)
    return found, replaced_versions(spark, root)
