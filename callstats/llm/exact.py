"""Exact duplicates by an extendible-hash index kept on shared files.

Every normalised text has a 64-bit key. Buckets of the index are ranges of the
key's leading bits. A directory of pointers starts with one bucket; a bucket
with more than ``bucket_entries`` keys is split by its next bit, and the
directory doubles when that bit is not yet part of it. The directory sends every
text to the task that owns its bucket. There, texts that share a key are compared
byte by byte, and those that differ are chained under the key, so a collision
never merges two texts. Rows then look up their verdict in their bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstats.llm.common import SPACES, by_bytes, saved, text_key, text_of

#: Bytes of texts that a task merges before it sends them to their bucket.
MERGED_BYTES = 64 << 20


def split_buckets(cells: dict[int, int], bucket_entries: int, max_bits: int) -> list[int]:
    """The bucket of every ``max_bits`` prefix, from the number of keys per prefix.

    A bucket is named by its first prefix. Buckets at ``max_bits`` are not
    split further, whatever they hold.
    """
    size = 1 << max_bits
    totals = [0] * (size + 1)
    for i in range(size):
        totals[i + 1] = totals[i] + cells.get(i, 0)
    directory, bits = [0], 0
    overfull = [(0, 0)]
    while overfull:
        first, local = overfull.pop()
        width = size >> local
        if totals[first + width] - totals[first] <= bucket_entries or local == max_bits:
            continue
        if local == bits:
            directory, bits = [b for b in directory for _ in (0, 1)], bits + 1
        step = size >> bits
        second = first + width // 2
        for slot in range(second // step, (first + width) // step):
            directory[slot] = second
        overfull += [(first, local + 1), (second, local + 1)]
    return [b for b in directory for _ in range(size >> bits)]


def smaller(a, b):
    """The smaller of two ids; null only if both are."""
    return b if a is None else a if b is None else min(a, b)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies that lie in one batch as one row, so that a text with many copies is sent on few times."""
    for whole in batches:
        for batch in by_bytes(whole, MERGED_BYTES):
            found: dict[tuple[int, str], list] = {}
            for doc_id, key, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "key", "text"))):
                seen = found.setdefault((key, text), [0, doc_id])
                seen[0] += 1
                seen[1] = smaller(seen[1], doc_id)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in found], pa.int64()), pa.array([t for _, t in found], batch["text"].type),
                 pa.array([n for n, _ in found.values()], pa.int64()),
                 pa.array([i for _, i in found.values()], batch["doc_id"].type)], ["key", "text", "n", "first_id"])


def chained(rows: Iterator[tuple]) -> list[list]:
    """[text, copies, smallest id] of each different text among the (text, copies, id) of one key."""
    links: list[list] = []
    for text, n, first_id in rows:
        for link in links:
            if link[0] == text:
                link[1] += n
                link[2] = smaller(link[2], first_id)
                break
        else:
            links.append([text, n, first_id])
    return links


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries of whole buckets, whose rows come sorted by key."""
    id_type, made = pa.null(), []

    def arrived():
        nonlocal id_type
        for batch in batches:
            id_type = batch["first_id"].type
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def entries():
        columns = list(zip(*made))
        types = (pa.int64(), pa.int64(), pa.int32(), pa.string(), id_type, pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["bucket", "key", "link", "text_sha256", "keep_id", "group_size"])

    for (bucket, key), rows in groupby(arrived(), itemgetter(0, 1)):
        first = next(rows)
        if first[2] is None:  # the only text with this key
            made.append((bucket, key, 1, first[5], first[4], 1))
        else:
            links = chained(r[2:5] for r in chain([first], rows))
            made += [(bucket, key, i, hashlib.sha256(text.encode()).hexdigest(), keep_id, n)
                     for i, (text, n, keep_id) in enumerate(links, 1)]
        if len(made) >= 10_000:
            yield entries()
            made = []
    if made:
        yield entries()


def build_index(texts: DataFrame, rows: DataFrame, bucket_entries: int, directory_bits: int) -> tuple[DataFrame, DataFrame]:
    """The directory (cell, bucket) and the index entries (bucket, key, link, text_sha256, keep_id, group_size).

    ``texts`` has doc_id, key and text; ``rows`` the same rows with text_sha256
    for the text. A text is only sent to its bucket if another row has its key.
    """
    spark = texts.sparkSession
    cell = F.shiftrightunsigned("key", 64 - directory_bits).alias("cell")
    keys = saved(rows.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"),
                                         F.min("text_sha256").alias("text_sha256")), "keys")
    cells = {r["cell"]: r["count"] for r in keys.groupBy(cell).count().collect()}
    # The directory has at most 2 ** directory_bits rows.
    directory = spark.createDataFrame(
        list(enumerate(split_buckets(cells, bucket_entries, directory_bits))), "cell long, bucket long")

    id_type = texts.schema["doc_id"].dataType.simpleString()
    shared = saved(keys.filter("n > 1").select("key"), "shared")
    sent = texts.join(shared, "key", "left_semi").select("doc_id", "key", "text").mapInArrow(
        _merged, f"key long, text string, n long, first_id {id_type}")
    alone = keys.filter("n = 1").select("key", F.lit(None).cast("string").alias("text"), "n", "first_id", "text_sha256")
    arriving = sent.withColumn("text_sha256", F.lit(None).cast("string")).unionByName(alone)
    entries = (arriving.select("*", cell).join(F.broadcast(directory), "cell")
               .select("bucket", "key", "text", "n", "first_id", "text_sha256")
               .repartition("bucket").sortWithinPartitions("bucket", "key")
               .mapInArrow(_owned, "bucket long, key long, link int, text_sha256 string, "
                                   f"keep_id {id_type}, group_size long"))
    return directory, saved(entries, "index")


def exact_duplicates(docs: DataFrame, *, bucket_entries: int = 20_000, directory_bits: int = 14,
                     key_bits: int = 64) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after each run of white space is replaced by
    one space; a null text is empty. Of equal texts the smallest doc_id stays
    (null only if there is no other). Rows that repeat both id and text share
    one verdict. An empty table gives no rows. Only ``doc_id`` and ``text`` are
    read. ``key_bits`` shortens the keys, so that tests meet collisions.
    """
    norm = F.regexp_replace(text_of(docs), SPACES, " ")
    # Short keys are spread over all buckets by their leading bits.
    key = F.shiftleft(F.shiftrightunsigned(F.xxhash64("text"), 64 - key_bits), 64 - key_bits)
    texts = docs.select("doc_id", text_key(docs).alias("text_key"), norm.alias("text")).withColumn("key", key)
    rows = saved(texts.select("doc_id", "text_key", "key", F.sha2("text", 256).alias("text_sha256")), "rows")
    directory, index = build_index(texts, rows, bucket_entries, directory_bits)
    cell = F.shiftrightunsigned("key", 64 - directory_bits).alias("cell")
    found = (rows.select("*", cell).join(F.broadcast(directory), "cell")
             .join(index, ["bucket", "key", "text_sha256"]))
    return found.select("doc_id", "text_key", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
