"""The list of active customers by their risk to leave, for staff to call, with a report on its quality."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstats.operators import leaving
from callstats.session import checkpoint_root
from callstats.sources import store
from callstats.sources.scratch import saved
from callstats.sources.tables import Tables

#: Start of the month for which risks are estimated.
DEFAULT_AS_OF = "2026-05-01 00:00:00"


def run_customers_about_to_leave(spark: SparkSession, tables_dir, out_root: str, as_of=DEFAULT_AS_OF) -> dict:
    """Publish the list under ``customers_about_to_leave`` and return measures of the method.

    They come from the last month before ``as_of``, estimated from the months
    before that one alone, and are stored under ``leaving_measures`` too.
    """
    users = saved(leaving.activity(Tables.of(spark, tables_dir).user_transactions, as_of), "activity")
    months = list(range(1, leaving.MONTHS + 2))
    examples = saved(leaving.figures(users, F.array(*map(F.lit, months))), "examples")
    tried = leaving.with_risk(examples.filter("month > 1"), examples.filter("month = 1"))
    found = leaving.measures(tried)
    store.publish(spark.createDataFrame([tuple(found.values())], "customers long, squared_error double, base_error double, "
                                        "ranked double"), f"{out_root}/leaving_measures")
    now = leaving.with_risk(examples.filter(F.col("month") <= leaving.MONTHS), leaving.figures(users, F.array(F.lit(0))))
    store.publish(now.select("UserID", "last_transaction_at", "risk"), f"{out_root}/customers_about_to_leave")
    return found


def customers_about_to_leave(spark: SparkSession, tables_dir, out_root: str | None = None,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    """Estimate the risks as of a day and return the list as stored."""
    out_root = out_root or f"{checkpoint_root(spark)}/callstats/leaving-{uuid.uuid4().hex[:12]}"
    run_customers_about_to_leave(spark, tables_dir, out_root, as_of)
    return store.read_current(spark, f"{out_root}/customers_about_to_leave")
