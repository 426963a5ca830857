"""Versioned output folders: replace a report or table whole, atomically.

A store is a folder of versions ``<root>/v<nanoseconds>-<tag>/``. A writer
adds a new version and Spark marks it complete with ``_SUCCESS`` when its
job commits; readers always take the newest complete version. So a report
is replaced whole, a reader never sees a half-written one, a stopped run
leaves the previous version in force, and nothing is deleted. Works on any
Hadoop file system (local, HDFS, object stores).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (fails if it exists)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def new_version(root: str, tag: str | None = None) -> str:
    return f"{root.rstrip('/')}/v{time.time_ns():020d}-{tag or uuid.uuid4().hex[:12]}"


def versions(spark: SparkSession, root: str) -> list[str]:
    """Complete versions of a store, oldest first."""
    out = []
    for name in sorted(list_names(spark, root)):
        if name.startswith("v") and exists(spark, f"{root.rstrip('/')}/{name}/{SUCCESS}"):
            out.append(f"{root.rstrip('/')}/{name}")
    return out


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version (checks markers from the newest down)."""
    for name in sorted(list_names(spark, root), reverse=True):
        path = f"{root.rstrip('/')}/{name}"
        if name.startswith("v") and exists(spark, f"{path}/{SUCCESS}"):
            return path
    return None


def publish(df: DataFrame, root: str, fmt: str = "parquet", *, tag: str | None = None,
            partition_by: list[str] | None = None, **options) -> str:
    """Write ``df`` as the new current version of the store at ``root``."""
    path = new_version(root, tag)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_current(spark: SparkSession, root: str, fmt: str = "parquet",
                 schema: StructType | None = None, **options) -> DataFrame | None:
    """The newest complete version, or ``None`` when the store is empty."""
    path = latest_version(spark, root)
    if path is None:
        return None
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
