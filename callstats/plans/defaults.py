"""Data-derived defaults for report parameters (one scalar aggregate each)."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstats.functions.clock import LOCAL_OFFSET_HOURS, shifted


def local_day_span(df: DataFrame, col: str, hours: int = -LOCAL_OFFSET_HOURS) -> tuple[dt.date, dt.date]:
    """First and last calendar day of ``col`` on the shifted clock."""
    day = F.to_date(shifted(col, hours))
    row = df.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    if row is None or row["hi"] is None:
        raise ValueError(f"no {col} values to derive a report day from")
    return row["lo"], row["hi"]


def report_as_of(queue_calls: DataFrame) -> dt.date:
    """The day after the last local call day: the nightly report's run date."""
    return local_day_span(queue_calls, "time_start")[1] + dt.timedelta(days=1)


def last_week_window(as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """The seven days before ``as_of``, midnight to midnight."""
    hi = dt.datetime(as_of.year, as_of.month, as_of.day)
    return hi - dt.timedelta(days=7), hi


def month_end(day: dt.date) -> dt.date:
    return dt.date(day.year, day.month, calendar.monthrange(day.year, day.month)[1])


def last_complete_month_end(user_transactions: DataFrame) -> dt.date:
    """The month end before the month of the latest transaction."""
    row = user_transactions.agg(F.max("DateCreated").alias("m")).first()
    if row is None or row["m"] is None:
        raise ValueError("no transactions to derive a month end from")
    first_of_month = row["m"].date().replace(day=1)
    return first_of_month - dt.timedelta(days=1)


def month_ends_until(last: dt.date, count: int = 7) -> list[dt.date]:
    """``count`` consecutive month ends ending with ``last``, ascending."""
    out = [last]
    while len(out) < count:
        out.append(out[-1].replace(day=1) - dt.timedelta(days=1))
    return sorted(out)
