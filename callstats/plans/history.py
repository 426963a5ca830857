"""History of customer accounts, kept from copies of a table that the source database overwrites.

Each copy is merged into the stored history: rows that changed or went away end
with it, and new or changed ones begin. A merge writes one version folder with
the rows in force and those that just ended. Rows that ended earlier are never
written again, so a merge costs as much as its copy, however long the history.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from callstats.sources import store


def merge_copy(open_rows: DataFrame, copy: DataFrame, taken_on: dt.date, key: str = "ID") -> DataFrame:
    """Rows in force after ``copy`` (valid_to is null) and those that end with it.

    ``open_rows`` has the copy's columns and ``valid_from``. Nulls equal nulls,
    and texts are compared exactly. Keys are never null; one that occurs twice
    in the copy fails the job.
    """
    day, columns = F.lit(taken_on), copy.columns
    # The count needs the same distribution by key as the join, so it adds no shuffle.
    counted = copy.withColumn("__rows", F.count("*").over(Window.partitionBy(key)))
    twice = F.raise_error(F.concat(F.lit(f"{key} occurs twice in a copy: "), F.col(key).cast("string")))
    copy = counted.filter(F.when(F.col("__rows") > 1, twice.cast("boolean")).otherwise(True)).drop("__rows")
    old, new = open_rows.alias("old"), copy.alias("new")
    both = old.join(new, F.col(f"old.{key}") == F.col(f"new.{key}"), "full")
    same = reduce(and_, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in columns])
    before = F.struct(*[F.col(f"old.{c}") for c in columns], F.col("old.valid_from").alias("valid_from"),
                      F.when(~same, day).alias("valid_to"))
    after = F.struct(*[F.col(f"new.{c}") for c in columns], day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    made = F.array(F.when(F.col(f"old.{key}").isNotNull(), before),
                   F.when(F.col(f"new.{key}").isNotNull() & ~same, after))
    return both.select(F.explode(made).alias("row")).filter("row is not null").select("row.*")


class History:
    """The stored history of one table under ``root``; ``schema`` is that of the copies."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str = "ID"):
        self.spark, self.root, self.key = spark, root, key
        self.schema = StructType([*schema.fields, StructField("valid_from", DateType()), StructField("valid_to", DateType())])

    def merges(self) -> dict[str, str]:
        """The newest complete version of each merged copy, by its day (yyyyMMdd), oldest first."""
        newest = {path.rsplit("-", 1)[1]: path for path in store.versions(self.spark, self.root)}
        return dict(sorted(newest.items()))

    def _rows(self, versions: list[str], state: str) -> DataFrame:
        """A version has no folder for a state without rows."""
        folders = [f"{v}/state={state}" for v in versions if store.exists(self.spark, f"{v}/state={state}")]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def load(self, copy: DataFrame, taken_on: dt.date) -> None:
        """Merge the copy of ``taken_on``.

        The latest copy may be loaded again, also corrected; its merge is then
        replaced. An older one is refused. A merge that stops midway leaves no
        complete version, so the history stays as it was.
        """
        tag, merges = taken_on.strftime("%Y%m%d"), self.merges()
        if merges and tag < max(merges):
            raise ValueError(f"copies must be loaded in order: {tag} comes after {max(merges)}")
        earlier = [path for day, path in merges.items() if day < tag]
        merged = merge_copy(self._rows(earlier[-1:], "open").drop("valid_to"), copy, taken_on, self.key)
        state = F.when(F.col("valid_to").isNull(), "open").otherwise("ended")
        store.publish(merged.withColumn("state", state), self.root, tag=tag, partition_by=["state"])

    def read(self) -> DataFrame:
        """All rows: one per key and unbroken run of copies in which none of its columns changes."""
        merges = list(self.merges().values())
        return self._rows(merges[-1:], "open").unionByName(self._rows(merges, "ended"))
