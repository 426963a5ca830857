"""Point-in-time balances from balance-carrying transactions.

The balance of a user at a date is the ``BeforeBalance`` of the user's
latest transaction up to that date (ties on time broken by the largest id).
Upper bounds are dates taken at 00:00, so later rows of that last day are
outside. Every "latest row" is a ``max_by`` aggregate, which Spark combines
map-side before the shuffle: the in-house account holding a large share of
all rows is reduced in every task before it reaches one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callstats.functions.clock import DEFAULT_BALANCE_LO, date_lit, to_date, to_datetime, ts_lit
from callstats.functions.money import MAJOR, major_units


def candidates(user_transactions: DataFrame, lo=DEFAULT_BALANCE_LO, hi=None) -> DataFrame:
    """Rows carrying a balance inside ``[lo, hi]`` (``hi`` optional)."""
    cond = F.col("BeforeBalance").isNotNull()
    if lo is not None:
        cond = cond & (F.col("DateCreated") >= ts_lit(lo))
    if hi is not None:
        cond = cond & (F.col("DateCreated") <= ts_lit(to_datetime(hi)))
    return user_transactions.filter(cond)


def row_order() -> F.Column:
    """Time and id as one number, by which a hash aggregate can pick the latest row."""
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0001-01-01 00:00:00', DateCreated)")
    return (F.coalesce(micros, F.lit(0)).cast("decimal(18,0)") * F.lit(f"1{0:019}").cast("decimal(20,0)")
            + F.col("id")).cast("decimal(38,0)")


def latest_balance(rows: DataFrame) -> DataFrame:
    """Per user, the balance of the latest row (ties: largest id)."""
    return (rows.groupBy("UserID").agg(F.max_by("BeforeBalance", row_order()).alias("_last"),
                                       F.max("DateCreated").alias("last_date"))
            .select("UserID", major_units("_last").alias("balance"), "last_date"))


def users_with_balance(user_transactions: DataFrame, lo=DEFAULT_BALANCE_LO, *, hi) -> DataFrame:
    """Users with a non-zero balance on some row inside ``[lo, hi]``."""
    return (candidates(user_transactions, lo, hi).filter(F.col("BeforeBalance") != 0)
            .select("UserID").distinct())


def balance_as_of(user_transactions: DataFrame, lo=DEFAULT_BALANCE_LO, *, hi) -> DataFrame:
    """Per user, the balance on the latest row inside ``[lo, hi]``."""
    return latest_balance(candidates(user_transactions, lo, hi))


def balance_snapshot(user_transactions: DataFrame, lo=DEFAULT_BALANCE_LO, *, hi) -> DataFrame:
    """``balance_as_of`` rows with a non-zero balance.

    The month-end list keeps users found with a non-zero balance in the
    period whose latest balance is not zero. A non-zero latest balance is
    itself a non-zero row of the period, so that user is always found and no
    second pass over the transactions is needed.
    """
    return balance_as_of(user_transactions, lo, hi=hi).filter(F.col("balance") != 0)


def balance_summary(user_transactions: DataFrame, lo=DEFAULT_BALANCE_LO, *, hi) -> DataFrame:
    """One row: users found, non-zero rows kept, rows filtered out, one user id.

    One pass: per user the latest balance and whether any row is non-zero,
    then a global count over the per-user rows.
    """
    last = F.max_by("BeforeBalance", row_order())
    per_user = (candidates(user_transactions, lo, hi).groupBy("UserID")
                .agg(last.alias("_b"), F.max((F.col("BeforeBalance") != 0).cast("int")).alias("_nz")))
    label = F.date_format(date_lit(to_date(hi)), "MMMM yyyy")
    return (per_user.agg(F.count_if(F.col("_nz") == 1).alias("users_found"),
                         F.count_if(F.col("_b") != 0).alias("nonzero_rows"),
                         F.max(F.when(F.col("_nz") == 1, F.col("UserID"))).alias("last_user"))
            .select(date_lit(to_date(hi)).alias("snapshot_date"), label.alias("month_label"),
                    "users_found", "nonzero_rows",
                    (F.col("users_found") - F.col("nonzero_rows")).alias("filtered_out"),
                    "last_user"))


def _bucket(dates: list[dt.date]) -> F.Column:
    """The first snapshot date at or after the row (dates taken at 00:00)."""
    expr = None
    for d in sorted(dates, reverse=True):
        bound = F.col("DateCreated") <= ts_lit(dt.datetime.combine(d, dt.time()))
        expr = F.when(bound, date_lit(d)) if expr is None else F.when(bound, date_lit(d)).otherwise(expr)
    return expr


def balances_at_dates(user_transactions: DataFrame, month_ends, lo=DEFAULT_BALANCE_LO) -> DataFrame:
    """Per user and snapshot date, the balance as of that date, for all dates in one pass.

    Returns ``(snapshot_date, UserID, balance, last_date, prev_balance,
    found)`` for every date from the user's first row on. ``prev_balance``
    is the balance at the previous date of the list (null before the user's
    first row); ``found`` says whether some non-zero row lies in
    ``[lo, snapshot_date]`` (the user is in ``users_with_balance``).

    Each row goes to the first date at or after it; the latest row and the
    non-zero flag per (user, date bucket) are partial aggregates. A per-user
    window over those few rows (at most one per date) carries each balance
    forward to the dates without rows.
    """
    dates = sorted({to_date(d) for d in month_ends})
    if not dates:
        raise ValueError("month_ends is empty")
    rows = candidates(user_transactions, lo, dates[-1]).withColumn("_bucket", _bucket(dates))
    per_bucket = rows.groupBy("UserID", "_bucket").agg(
        F.max_by("BeforeBalance", row_order()).alias("b"), F.max("DateCreated").alias("t"),
        F.max((F.col("BeforeBalance") != 0).cast("int")).alias("_nz")).withColumn("_last", F.struct("b", "t"))
    w = Window.partitionBy("UserID").orderBy("_bucket")
    spans = per_bucket.select(
        "UserID", "_bucket", "_last",
        F.lead("_bucket").over(w).alias("_next"),
        F.lag("_last").over(w).alias("_prev"),
        F.max("_nz").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_found"))
    all_dates = F.array(*[date_lit(d) for d in dates])
    covered = F.filter(all_dates, lambda d: (d >= F.col("_bucket"))
                       & (F.col("_next").isNull() | (d < F.col("_next"))))
    grid = spans.select("UserID", "_bucket", "_last", "_prev", "_found",
                        F.explode(covered).alias("snapshot_date"))
    prev = F.when(F.col("snapshot_date") == F.col("_bucket"), F.col("_prev.b")) \
        .otherwise(F.col("_last.b"))
    first = date_lit(dates[0])
    return grid.select("snapshot_date", "UserID", major_units("_last.b").alias("balance"),
                       F.col("_last.t").alias("last_date"),
                       F.when(F.col("snapshot_date") != first, major_units(prev)).alias("prev_balance"),
                       (F.col("_found") == 1).alias("found"))


def snapshots_from_grid(grid: DataFrame) -> DataFrame:
    """``balance_snapshot`` rows of every date of a ``balances_at_dates`` grid."""
    return (grid.filter(F.col("found") & (F.col("balance") != 0))
            .select("snapshot_date", "UserID", "balance", "last_date"))


def summaries_from_grid(grid: DataFrame, month_ends) -> DataFrame:
    """``balance_summary`` of every date of a ``balances_at_dates`` grid (dates without users too)."""
    dates = sorted({to_date(d) for d in month_ends})
    per_date = (grid.groupBy("snapshot_date")
                .agg(F.count_if("found").alias("users_found"),
                     F.count_if(F.col("found") & (F.col("balance") != 0)).alias("nonzero_rows"),
                     F.max(F.when(F.col("found"), F.col("UserID"))).alias("last_user")))
    spark = grid.sparkSession
    calendar = spark.range(1).select(F.explode(F.array(*[date_lit(d) for d in dates])).alias("snapshot_date"))
    return (calendar.join(per_date, "snapshot_date", "left")
            .select("snapshot_date", F.date_format("snapshot_date", "MMMM yyyy").alias("month_label"),
                    F.coalesce("users_found", F.lit(0)).cast("bigint").alias("users_found"),
                    F.coalesce("nonzero_rows", F.lit(0)).cast("bigint").alias("nonzero_rows"),
                    (F.coalesce("users_found", F.lit(0)) - F.coalesce("nonzero_rows", F.lit(0)))
                    .cast("bigint").alias("filtered_out"),
                    "last_user")
            .orderBy("snapshot_date"))


def month_end_snapshots(user_transactions: DataFrame, month_ends, lo=DEFAULT_BALANCE_LO) -> DataFrame:
    """``balance_snapshot`` for every date in ``month_ends`` from one pass."""
    return snapshots_from_grid(balances_at_dates(user_transactions, month_ends, lo))


def month_end_summaries(user_transactions: DataFrame, month_ends, lo=DEFAULT_BALANCE_LO) -> DataFrame:
    """``balance_summary`` for every date in ``month_ends`` from one pass."""
    return summaries_from_grid(balances_at_dates(user_transactions, month_ends, lo), month_ends)


def balance_month_change(user_transactions: DataFrame, month_ends, lo=DEFAULT_BALANCE_LO) -> DataFrame:
    """Per user and month end after the first: balance, previous balance and change."""
    dates = sorted({to_date(d) for d in month_ends})
    grid = balances_at_dates(user_transactions, dates, lo).filter(F.col("snapshot_date") != date_lit(dates[0]))
    change = (F.coalesce("balance", F.lit(0).cast(MAJOR))
              - F.coalesce("prev_balance", F.lit(0).cast(MAJOR))).cast("decimal(21,4)")
    return grid.select("snapshot_date", "UserID", "prev_balance", "balance", change.alias("change"))
