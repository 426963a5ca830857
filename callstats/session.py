"""Spark session settings used by the reports."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every report relies on: adaptive execution re-plans joins and
# shuffle sizes at run time, timestamps are read and compared without a zone.
REPORT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster reading tens of terabytes: many initial shuffle
# partitions that adaptive execution coalesces to ~256 MB each, 256 MB input
# splits, and skewed join partitions split above 1 GB.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "callstats",
                  conf: dict[str, str] | None = None, *, large: bool = False) -> SparkSession:
    """Create or fetch a session with the report settings (and, with ``large``, cluster sizing)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sizing = LARGE_CLUSTER_CONF if large else {}
    for key, value in {**REPORT_CONF, **sizing, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stream progress, stores kept between runs and lineage cuts live under it,
    so they survive the loss of any executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value.rstrip("/")
