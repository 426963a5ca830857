"""Clock, day and duration helpers.

Stored times are UTC wall times (``TIMESTAMP_NTZ``). Reports read some tables
on a shifted clock, so each filter states its shift in hours. Shifts are moved
onto the constant (``ts - 3h > since`` becomes ``ts > since + 3h``) so the
comparison reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset of the site's local clock (UTC+03:00) from the stored UTC times.
LOCAL_OFFSET_HOURS = 3
# Default start of the operator and weekday reports.
DEFAULT_SINCE = "2021-08-01 00:00:00"
# Default lower bound of the balance reports.
DEFAULT_BALANCE_LO = "2021-01-01 00:00:00"
# Default first day of the nightly report.
DEFAULT_FIRST_DAY = "2021-08-01"


def to_datetime(value) -> dt.datetime:
    """Accept ``datetime``, ``date`` or ISO text and return a naive ``datetime``."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def ts_lit(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, independent of the session time zone."""
    return F.lit(to_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value) -> Column:
    return F.lit(to_date(value).isoformat()).cast("date")


def shifted(col: Column | str, hours: int) -> Column:
    """``col`` read on a clock ``hours`` ahead of the stored one."""
    col = F.col(col) if isinstance(col, str) else col
    return col if hours == 0 else col + F.lit(dt.timedelta(hours=hours))


def later_than(col: str, since, hours: int = 0) -> Column:
    """``col + hours > since`` with the shift moved onto the constant."""
    return F.col(col) > ts_lit(to_datetime(since) - dt.timedelta(hours=hours))


def earlier_than(col: str, until, hours: int = 0) -> Column:
    """``col + hours < until`` with the shift moved onto the constant."""
    return F.col(col) < ts_lit(to_datetime(until) - dt.timedelta(hours=hours))


def local_day(col: str, hours: int) -> Column:
    """Calendar date of ``col`` on the shifted clock."""
    return F.to_date(shifted(col, hours))


def iso_weekday(col: Column | str) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    col = F.col(col) if isinstance(col, str) else col
    return (F.weekday(col) + 1).cast("int")


def epoch_seconds(col: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a zone-free timestamp (no session zone involved)."""
    col = F.col(col) if isinstance(col, str) else col
    return (F.unix_date(F.to_date(col)).cast("bigint") * 86400 + F.hour(col) * 3600
            + F.minute(col) * 60 + F.floor(F.second(col)))


def rounded_seconds(ms_col: str) -> Column:
    """Milliseconds to whole seconds, halves up: ``floor((ms + 500) / 1000)``."""
    return F.expr(f"floor((`{ms_col}` + 500) / 1000)").cast("bigint")


def mean_seconds(ms_col: str) -> Column:
    """Aggregate: mean of ``ms_col`` in whole seconds, halves up, exact.

    ``floor((sum/n + 500) / 1000)`` is computed as integer division
    ``(sum + 500 n) div (1000 n)``, so no floating point is involved and the
    result is null when no row is counted.
    """
    c = f"`{ms_col}`"
    return F.expr(f"(sum({c}) + 500 * count({c})) div (1000 * count({c}))")


def hms(seconds: Column) -> Column:
    """Whole seconds as ``H:MM:SS`` text (null stays null)."""
    s = seconds.cast("bigint")
    return F.when(s.isNotNull(), F.format_string(
        "%d:%02d:%02d", F.floor(s / 3600), F.floor(s / 60) % 60, s % 60))


def hms_to_seconds(text: Column) -> Column:
    """``H:MM:SS`` text back to whole seconds (empty or null gives null)."""
    parts = F.split(F.trim(text), ":")
    return F.when(F.length(F.trim(text)) > 0,
                  F.element_at(parts, 1).cast("bigint") * 3600
                  + F.element_at(parts, 2).cast("bigint") * 60
                  + F.element_at(parts, 3).cast("bigint"))


def open_window_days(start: Column, end: Column | None = None) -> Column:
    """Days ``d`` whose open window ``(d 00:00, d+1 00:00)`` holds the row.

    A row counts on day ``d`` when ``start > d`` and, if ``end`` is given,
    ``end < d + 1 day``. Without ``end`` that is the start's date; a
    start exactly at midnight has no day. With ``end`` the days run from ``date(end)`` to
    the last midnight before ``start``, at most one day for an ordinary row;
    a null end gives no day. The result is an array to explode.
    """
    last_before_start = F.when(start == F.to_date(start).cast("timestamp_ntz"),
                               F.date_sub(F.to_date(start), 1)).otherwise(F.to_date(start))
    if end is None:
        return F.when(start != F.to_date(start).cast("timestamp_ntz"), F.array(F.to_date(start)))
    first = F.to_date(end)
    return F.when(first <= last_before_start, F.sequence(first, last_before_start))
