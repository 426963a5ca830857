"""Rows stored by day in a catalog table, each key kept once.

The table is plain Parquet, partitioned by day. A batch adds the rows whose keys
are not stored yet, so one that is repeated after a stop adds what was missing.
Copies of a row carry the same time and id, so a batch is checked against the
stored keys of its own days and id ranges only; ids are given in arrival
order, so those are mostly the newest.

``compact`` merges the small files of a day into a new folder and points the day's
partition there.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callstats.sources import store

# Ids per range that a batch is checked against.
ID_BLOCK = 1_000_000


def trigger_limit(files: int | None) -> dict[str, int]:
    """Reader option for at most ``files`` new files per trigger; None takes all that have arrived."""
    return {} if files is None else {"maxFilesPerTrigger": files}


class DayFacts:
    """Rows with a ``day`` column under ``root``, unique on ``keys`` (the last key is the id).

    The catalog's table is named after ``root`` and made on first use, with the
    days that are stored there already. One load or compaction runs at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys=("day", "id"),
                 block: int = ID_BLOCK):
        if "day" not in schema.fieldNames():
            raise ValueError("a day-partitioned store needs a day column")
        self.spark, self.root, self.schema, self.keys = spark, root.rstrip("/"), schema, list(keys)
        self.block = block
        self.name = f"callstats_{hashlib.md5(self.root.encode()).hexdigest()}"

    def _table(self) -> DataFrame:
        if self.spark.catalog.tableExists(self.name):
            # Another session, such as a stream's, may have added files.
            self.spark.catalog.refreshTable(self.name)
        else:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet PARTITIONED BY (day) LOCATION '{self.root}'")
            if store.exists(self.spark, self.root):
                self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        return self.spark.table(self.name)

    def read(self, days=None) -> DataFrame:
        """Stored rows (of ``days`` only, when given), each key once."""
        rows = self._table().select(*self.schema.fieldNames())
        return rows if days is None else rows.filter(F.col("day").isin(*list(days)))

    def files(self) -> DataFrame:
        """(day, path, bytes) of the data files that a reader opens now, from their folders, not their rows."""
        folders = sorted({unquote(path.rpartition("/")[0]) for path in self._table().inputFiles()})
        if not folders:
            return self.spark.createDataFrame([], "day date, path string, bytes long")
        day = F.regexp_extract("_metadata.file_path", "/day=([^/]+)/[^/]+$", 1).try_cast("date")
        return (self.spark.read.format("binaryFile").load(folders)
                .select(day.alias("day"), F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_size").alias("bytes")))

    def _near(self, blocks: dict[int, tuple[int, int]]) -> Column:
        """Ids between the least and greatest one of each block, as ranges that file statistics can answer."""
        ranges: list[list[int]] = []
        for b, (lo, hi) in sorted(blocks.items()):
            if b - 1 in blocks:
                ranges[-1][1] = hi
            else:
                ranges.append([lo, hi])
        key = F.col(self.keys[-1])
        return reduce(Column.__or__, [key.between(lo, hi) for lo, hi in ranges])

    def extent(self, rows: DataFrame, source: Column | None = None) -> tuple[list[Row], list[str]]:
        """Days and id ranges that a batch touches, and the distinct values of ``source``, read in one pass."""
        key = F.col(self.keys[-1])
        found = (rows.select("day", F.floor(key / self.block).alias("block"), key.alias("key"),
                             (F.lit(None).cast("string") if source is None else source).alias("source"))
                 .groupingSets([["day", "block"]] + ([] if source is None else [["source"]]), "day", "block", "source")
                 .agg(F.grouping("source").alias("ranges"), F.min("key").alias("lo"), F.max("key").alias("hi"))
                 .collect())
        return [r for r in found if r["ranges"]], [r["source"] for r in found if not r["ranges"]]

    def fresh(self, rows: DataFrame, touched: list[Row] | None = None) -> DataFrame:
        """The rows of a batch whose key is not stored yet, kept (persisted) once they are computed.

        Use all of them before the first ``append``, then ``unpersist`` the result. Without
        the ranges that ``extent`` has found, ``rows`` are read twice, so persist them
        until then if they are costly to compute.
        """
        rows = rows.select(*self.schema.fieldNames())
        touched = self.extent(rows)[0] if touched is None else touched
        new = rows.dropDuplicates(self.keys)
        if touched:
            blocks: dict[int, tuple[int, int]] = {}
            for r in touched:
                lo, hi = blocks.get(r["block"], (r["lo"], r["hi"]))
                blocks[r["block"]] = min(lo, r["lo"]), max(hi, r["hi"])
            stored = self.read(sorted({r["day"] for r in touched})).filter(self._near(blocks))
            new = new.join(stored.select(*self.keys), self.keys, "left_anti")
        return new.persist()

    def append(self, fresh: DataFrame) -> None:
        """Store rows returned by ``fresh``; there must be some."""
        # The table was made when its keys were read; its names need no new listing of its files.
        columns = self.spark.table(self.name).columns
        fresh.select(*columns).hint("rebalance", "day").write.insertInto(self.name)

    def append_new(self, rows: DataFrame, touched: list[Row] | None = None) -> list:
        """Append the rows whose key is not stored yet; return the days they fall on."""
        new = self.fresh(rows, touched)
        try:
            days = [r["day"] for r in new.select("day").distinct().collect()]
            if days:
                self.append(new)
            return days
        finally:
            new.unpersist()

    def compact(self, target_bytes: int = 128 << 20, *, session_only: bool = False) -> list[str]:
        """Merge each day's files into files of about ``target_bytes``; return the folders no longer read.

        A day is switched to its new folder at once, so readers see its old
        files or its new ones, and a stop leaves every day whole. Days that have
        no more files than they need are left as they are. The catalog alone
        knows the new folders, so it must outlast the session, unless
        ``session_only`` says that the table need not. Old folders stay in place for
        readers that began before.
        """
        if not session_only and self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            raise ValueError("compaction needs a catalog that outlasts the session")
        sizes = self.files().groupBy("day").agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes")).collect()
        pieces = {r["day"]: max(1, math.ceil(r["bytes"] / target_bytes)) for r in sizes}
        pieces = {r["day"]: pieces[r["day"]] for r in sizes if r["files"] > pieces[r["day"]]}
        if not pieces:
            return []
        # Days of several files spread their rows over them by id.
        count = F.try_element_at(F.create_map(*[F.lit(x) for pair in pieces.items() for x in pair]), F.col("day"))
        merged = f"{self.root}-merged/{uuid.uuid4().hex}"
        (self.read(pieces).repartition("day", F.pmod(F.xxhash64(self.keys[-1]), count))
         .write.partitionBy("day").parquet(merged))
        replaced = []
        for day in pieces:
            one = f"{self.name} PARTITION (day = DATE'{day}')"
            told = self.spark.sql(f"DESCRIBE TABLE EXTENDED {one}").collect()
            replaced += [r["data_type"] for r in told if r["col_name"] == "Location"][:1]
            self.spark.sql(f"ALTER TABLE {one} SET LOCATION '{merged}/day={day}'")
        return replaced
