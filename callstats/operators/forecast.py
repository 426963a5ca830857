"""Staffing forecast: expected answered incoming calls per local day and hour.

A seasonal mean: the forecast for a future day and hour is the mean count of
the same local weekday and hour over the last ``weeks`` weeks of history, or
as many of them as have data, with hours without calls counted as zero. History is reduced to one row per
(weekday, hour) by a grouped aggregate, then joined to the future calendar
of ``horizon_days * 24`` rows, so the result is bounded by the horizon.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callstats.functions.clock import LOCAL_OFFSET_HOURS, date_lit, iso_weekday, to_date, ts_lit
from callstats.operators.calls import once_per_id

DEFAULT_WEEKS = 8
DEFAULT_HORIZON_DAYS = 14


def hourly_answered(queue_calls: DataFrame, first_day, last_day) -> DataFrame:
    """Answered calls per local (day, hour) in ``[first_day, last_day]``."""
    lo = dt.datetime.combine(to_date(first_day), dt.time())
    hi = dt.datetime.combine(to_date(last_day) + dt.timedelta(days=1), dt.time())
    shift = dt.timedelta(hours=LOCAL_OFFSET_HOURS)
    rows = once_per_id(queue_calls.filter(
        (F.col("ts_servicing_ms") != 0) & (F.col("time_start") >= ts_lit(lo + shift))
        & (F.col("time_start") < ts_lit(hi + shift))), ("time_start",))
    local = F.col("time_start") - F.lit(dt.timedelta(hours=LOCAL_OFFSET_HOURS))
    return (rows.groupBy(F.to_date(local).alias("day"), F.hour(local).alias("hour"))
            .agg(F.count(F.lit(1)).alias("calls")))


def incoming_volume_forecast(spark: SparkSession, queue_calls: DataFrame, *, last_day,
                             weeks: int = DEFAULT_WEEKS,
                             horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Expected answered calls for each local hour of the ``horizon_days`` after ``last_day``."""
    if weeks < 1 or horizon_days < 1:
        raise ValueError("weeks and horizon_days must be positive")
    last = to_date(last_day)
    first = last - dt.timedelta(days=7 * weeks - 1)
    history = hourly_answered(queue_calls, first, last)
    seasonal = (history.groupBy(iso_weekday(F.col("day")).alias("weekday"), "hour")
                .agg(F.sum("calls").alias("calls"), F.min("day").alias("since")))
    # At most 168 rows: the first day of any of them tells how many weeks have data.
    covered = F.ceil((F.datediff(date_lit(last), F.min("since").over(Window.partitionBy())) + 1) / 7)
    seasonal = seasonal.select("weekday", "hour", (F.col("calls") / covered).alias("expected_calls"))
    future = (spark.range(horizon_days * 24)
              .select(F.date_add(date_lit(last), (F.col("id") / 24).cast("int") + 1).alias("day"),
                      (F.col("id") % 24).cast("int").alias("hour"))
              .withColumn("weekday", iso_weekday(F.col("day"))))
    return (future.join(seasonal, ["weekday", "hour"], "left")
            .select("day", "hour", "weekday",
                    F.coalesce("expected_calls", F.lit(0.0)).alias("expected_calls"),
                    F.lit(weeks).alias("history_weeks"))
            .orderBy("day", "hour"))
