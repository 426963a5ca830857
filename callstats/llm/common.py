"""Helpers shared by the text operators: word rules and row removal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callstats.sources.scratch import saved

#: Runs of the six ASCII white-space characters, for Java's and Python's patterns alike.
SPACES = r"[\x20\x09-\x0D]+"
#: A word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"
#: Odd multipliers of the hash that names pairs of numbers.
FIRST, SECOND, THIRD = (np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
#: Most 64-bit words of the marks that ``likely_in`` broadcasts, whatever the number of keys.
MARK_WORDS = 1 << 19


def name_of(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """64-bit names of pairs; two different pairs share one by a chance of 1 in 2^64."""
    made = (a ^ a >> np.uint64(31)) * FIRST + b
    made = (made ^ made >> np.uint64(30)) * SECOND
    made = (made ^ made >> np.uint64(27)) * THIRD
    return made ^ made >> np.uint64(31)


def text_of(df: DataFrame) -> Column:
    """The text column, null read as empty."""
    return F.coalesce(df["text"], F.lit(""))


def text_key(df: DataFrame) -> Column:
    """A 64-bit key of the text that, with doc_id, names a row."""
    return F.xxhash64(text_of(df))


def by_bytes(batch: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with at most ``limit`` bytes of ``text``, or a single longer one."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        past = int(ends[at - 1]) if at else 0
        end = max(at + 1, int(np.searchsorted(ends, past + limit, side="right")))
        yield batch.slice(at, end - at)
        at = end


def likely_in(rows: DataFrame, columns: list[str], keys: DataFrame, named: list[str]) -> DataFrame:
    """All rows whose ``columns`` equal ``named`` in a row of ``keys``, and few others.

    Before a join of wide rows with few keys, this leaves out most rows that
    the join would shuffle in vain. Each key sets one bit of a bitmap of
    bounded size, so very many keys let more of the other rows through.
    """
    def place(names: list[str]) -> tuple[Column, Column]:
        key = F.xxhash64(*names)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(key, F.lit(64)).cast("int"))
        return F.pmod(F.shiftrightunsigned(key, 6), F.lit(MARK_WORDS)).alias("__word"), bit.alias("__bit")

    marks = keys.select(*place(named)).groupBy("__word").agg(F.bit_or("__bit").alias("__marks"))
    return rows.select("*", *place(columns)).join(F.broadcast(marks), "__word").filter(
        F.col("__marks").bitwiseAND(F.col("__bit")) != 0).select(rows.columns)


def keep_one(found: DataFrame, group: str) -> DataFrame:
    """Marks that keep one text of each ``group`` in ``found`` (doc_id, text_key, kept).

    Rows kept there share their group's smallest id, or have none. Where their
    texts differ, the one with the smallest key stays.
    """
    found = saved(found.select("doc_id", "text_key", "kept", group), "found")
    first = found.filter("kept").groupBy(group).agg(F.min("text_key").alias("first_key"))
    chosen = found.filter("kept").join(first, group).withColumn("kept", F.col("text_key") == F.col("first_key"))
    columns = ["doc_id", "text_key", "kept"]
    return chosen.select(columns).unionByName(found.filter("not kept").select(columns))


def keep_marked(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows of ``docs`` that ``marks`` (doc_id, text_key, kept) keeps, each repeated row once.

    Only the dropped and the repeated keys are joined with the texts, so the
    planner can broadcast them when their files are small and shuffles both
    sides when they are not.
    """
    special = saved(marks.groupBy("doc_id", "text_key")
                    .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
                    .filter("not kept or rows > 1")
                    .select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"),
                            F.col("kept").alias("__kept")), "marks")
    on = docs["doc_id"].eqNullSafe(special["__id"]) & (text_key(docs) == special["__key"])
    once = docs.join(special, on, "left_anti")
    repeated = special.filter("__kept")
    if repeated.isEmpty():
        return once
    on = docs["doc_id"].eqNullSafe(repeated["__id"]) & (text_key(docs) == repeated["__key"])
    again = docs.join(repeated, on).dropDuplicates(["__id", "__key"]).select(*[docs[c] for c in docs.columns])
    return once.unionByName(again)
