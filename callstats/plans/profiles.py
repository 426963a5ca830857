"""The table of whole customers: built by a batch job, read by phone number while a call rings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstats.operators import profiles
from callstats.plans import report_entry
from callstats.session import checkpoint_root
from callstats.sources import store
from callstats.sources.tables import Tables


@report_entry
def run_customer_profiles(spark: SparkSession, tables_dir: str, out_root: str) -> str:
    """Publish the profiles in order of phone number, so that a look-up reads the files and row groups of one."""
    t = Tables.of(spark, tables_dir)
    rows = profiles.customer_profiles(t.accounts, t.geo_ranges, t.first_deposits, t.user_transactions, t.all_incoming())
    ordered = rows.repartitionByRange("TelephoneNumber", "ID").sortWithinPartitions("TelephoneNumber", "ID")
    return store.publish(ordered, f"{out_root}/customer_profiles")


def profiles_of_number(spark: SparkSession, out_root: str, number: int) -> DataFrame:
    """The stored profiles of one phone number."""
    return store.read_current(spark, f"{out_root}/customer_profiles").filter(F.col("TelephoneNumber") == number)


def customer_profiles(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Build the table of whole customers and return it as stored."""
    out_root = out_root or f"{checkpoint_root(spark)}/callstats/profiles-{uuid.uuid4().hex[:12]}"
    return spark.read.parquet(run_customer_profiles(spark, tables_dir, out_root))
