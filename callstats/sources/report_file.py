"""The nightly report file: a headerless seven-column CSV, newest day first.

Means are written as ``H:MM:SS`` and a null mean as an empty cell. The file
is published as a new version of its store (see ``store``), so a rerun
replaces it whole and a reader never sees a partial file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callstats.functions.clock import hms, hms_to_seconds
from callstats.sources import store

# Column layout of the report file.
REPORT_FILE_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("in_calls", T.LongType()),
    T.StructField("talk", T.StringType()),
    T.StructField("ivr", T.StringType()),
    T.StructField("ringing", T.StringType()),
    T.StructField("out_calls", T.LongType()),
    T.StructField("missed_calls", T.LongType()),
])


def write_report_csv(report: DataFrame, root: str, observation: Observation | None = None) -> str:
    """Publish ``report`` (rows of the daily report) as the current report file.

    The report has one row per calendar day, so it is written as one file in
    one task, newest day first. With ``observation``, the written row count
    is gathered during the write (``observation.get["rows"]``).
    """
    text = report.select("day", "in_calls", hms(F.col("talk_s")).alias("talk"),
                         hms(F.col("ivr_s")).alias("ivr"), hms(F.col("ringing_s")).alias("ringing"),
                         "out_calls", "missed_calls")
    if observation is not None:
        text = text.observe(observation, F.count(F.lit(1)).alias("rows"))
    ordered = text.coalesce(1).sortWithinPartitions(F.desc("day"))
    return store.publish(ordered, root, "csv", header="false", dateFormat="yyyy-MM-dd")


def read_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read the current report file with its declared schema, means back in seconds.

    Rows whose field count is not seven make the read fail.
    """
    path = store.latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no report file published under {root}")
    raw = (spark.read.schema(REPORT_FILE_SCHEMA)
           .options(header="false", mode="FAILFAST", dateFormat="yyyy-MM-dd")
           .csv(path))
    return raw.select("day", "in_calls",
                      hms_to_seconds(F.col("talk")).alias("talk_s"),
                      hms_to_seconds(F.col("ivr")).alias("ivr_s"),
                      hms_to_seconds(F.col("ringing")).alias("ringing_s"),
                      "out_calls", "missed_calls")
