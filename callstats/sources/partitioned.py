"""A table whose partitions (days, month ends, key buckets) are replaced one run at a time.

Each run writes the partitions it replaces into a new version folder
``<root>/v<nanoseconds>-<tag>/`` and then commits it by writing
``_COMMITTED``: the partition values it replaces (a value with no rows in
the run is replaced by nothing, so its rows drop out) and the resulting map
from every partition value to the folder holding its current rows. A reader
takes the newest committed map. So a replace is atomic per run, readers
never see a half-written run, untouched partitions keep their rows,
rerunning a run gives the same table, and nothing is ever deleted. The
partition column is also kept inside the data files (unless they are single files), so reading a chosen
set of partition folders needs no directory-based partition discovery.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callstats.sources import store

COMMITTED = "_COMMITTED"


def _part_dir(value) -> str:
    return f"_part={value}"


class PartitionedStore:
    """Versioned partitions of one table under ``root``, keyed by ``column``.

    Each commit marker holds the complete map from partition value to the
    folder with its current rows, so a reader opens only the newest marker
    however many runs came before. One writer at a time is assumed (one job
    or one stream per store). With ``single_files`` each partition is one
    file without the partition column, for readers that take the file as it
    is; its value is then read from the folder name.
    """

    def __init__(self, spark: SparkSession, root: str, column: str, schema: StructType,
                 fmt: str = "parquet", *, single_files: bool = False, **options):
        self.spark, self.root, self.column, self.schema = spark, root.rstrip("/"), column, schema
        self.fmt, self.options, self.single_files = fmt, options, single_files

    def _newest_marker(self) -> dict | None:
        for name in sorted(store.list_names(self.spark, self.root), reverse=True):
            marker = f"{self.root}/{name}/{COMMITTED}"
            if name.startswith("v") and store.exists(self.spark, marker):
                return json.loads(store.read_text_file(self.spark, marker))
        return None

    def has_version(self, tag: str) -> bool:
        """Whether a committed run was tagged ``tag``."""
        suffix = f"-{tag}"
        return any(name.startswith("v") and name.endswith(suffix)
                   and store.exists(self.spark, f"{self.root}/{name}/{COMMITTED}")
                   for name in store.list_names(self.spark, self.root))

    def current_paths(self) -> dict[str, str]:
        """Partition value (as text) -> folder holding its current rows (absent when empty)."""
        marker = self._newest_marker()
        return dict(marker["current"]) if marker else {}

    def partitions(self) -> list[str]:
        """Partition values that currently hold rows."""
        return sorted(self.current_paths())

    def state(self) -> tuple[dict[str, str], dict]:
        """``current_paths`` and ``notes`` of one and the same committed run."""
        marker = self._newest_marker() or {}
        return dict(marker.get("current", {})), marker.get("notes", {})

    def read(self, values=None, *, paths: dict[str, str] | None = None) -> DataFrame:
        """Current rows, optionally only of the given partition values.

        ``paths``, from ``state``, reads the table as it was then.
        """
        paths = self.current_paths() if paths is None else paths
        if values is not None:
            wanted = {str(v) for v in values}
            paths = {k: v for k, v in paths.items() if k in wanted}
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if not self.single_files:
            return reader.schema(self.schema).load(sorted(paths.values()))
        stored = StructType([f for f in self.schema.fields if f.name != self.column])
        value = F.regexp_extract("_metadata.file_path", "_part=([^/]+)/", 1).cast(self.schema[self.column].dataType)
        return (reader.schema(stored).load(sorted(paths.values())).withColumn(self.column, value)
                .select(*self.schema.fieldNames()))

    def replace(self, df: DataFrame, values, tag: str | None = None, *, file_key: Column | None = None,
                notes: dict | None = None) -> str:
        """Replace partitions ``values`` (dates or integers) with the rows of ``df``.

        Rows of ``df`` must belong to those partitions; a listed value without
        rows in ``df`` is emptied. Rows of a partition that are equal in
        ``file_key`` share one file. ``notes`` are committed with the rows.
        """
        values = sorted({str(v) for v in values})
        current = self.current_paths()
        path = store.new_version(self.root, tag)
        rows = df.select(*self.schema.fieldNames())
        rows = rows.withColumn("_part", F.col(self.column).cast("string"))
        if self.single_files:
            rows = rows.drop(self.column).repartition("_part")
        elif file_key is not None:
            rows = rows.repartition("_part", file_key)
        else:
            # Rows of a partition meet in few tasks, so it gets few files; a large one is still split.
            rows = rows.hint("rebalance", "_part")
        (rows.write.mode("errorifexists").format(self.fmt).options(**self.options)
         .partitionBy("_part").save(path))
        written = {name.split("=", 1)[1] for name in store.list_names(self.spark, path)
                   if name.startswith("_part=")}
        for value in values:
            current.pop(value, None)
            if value in written:
                current[value] = f"{path}/{_part_dir(value)}"
        marker = {"replaced": values, "current": current, "notes": notes or {}}
        store.write_text_file(self.spark, f"{path}/{COMMITTED}", json.dumps(marker))
        return path
