"""Documents whose sets of word shingles are nearly equal, joined in tiles of similar size.

Only sets of similar size can be similar, so each tile holds two neighbouring size
bands. There, two similar sets differ in at most d shingles. A tile deals the shingles
into d + 1 segments by their hash; then at least one segment of the two is equal, and
its key brings them together. All sets with a common key are first compared with one
of them, which links most copies in time linear in their number. Where that leaves a
key's sets in several groups, the rest are compared in square blocks: the bits in
which two hashed bitmaps differ bound the overlap from above, and only pairs that
pass are intersected exactly. A block first names no more of them than could join
its groups, fewer than it has sets. Only where some of those turn out not to be
similar are others tried.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstats.llm.common import by_bytes, likely_in, name_of, saved, text_key, text_of
from callstats.operators.components import connected_components

#: Bytes of texts whose words are hashed together.
CHUNK = 1 << 22
#: 64-bit parts of a bitmap.
PARTS = 32
#: Sets of one key that a task compares with each other or with as many more.
BLOCK = 1024
#: Times that blocks name only as many pairs as could join their groups, before they name all that are left.
FOREST_ROUNDS = 2


def size_bands(percent: int, largest: int) -> list[int]:
    """First size of each band: no set of one band is similar to one two bands further."""
    bands = [1]
    while bands[-1] <= largest:
        bands.append(100 * bands[-1] // percent + 1)
    return [*bands, 100 * bands[-1] // percent + 1]


def shingle_sets(texts: list[bytes], shingle: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text, words lower-cased in A-Z."""
    words = [t.lower().split() for t in texts]
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    coded = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in numbers], np.uint64)[coded]
    made, at = [], 0
    for n in map(len, words):
        part = hashes[at:at + n]
        at += n
        width = min(shingle, n)
        found = np.full(max(n - width + 1, 0) if n else 0, width, np.uint64)
        for i in range(width):
            found = name_of(found, part[i:i + len(found)])
        made.append(np.unique(found))
    return made


def tile_keys(found: np.ndarray, bands: list[int], percent: int) -> np.ndarray:
    """Keys of the segments of a sorted set in its two tiles."""
    band = bisect_right(bands, len(found)) - 1
    sums = np.append(np.uint64(0), np.cumsum(name_of(found, np.uint64(1)), dtype=np.uint64))
    made = []
    for tile in {band, max(band - 1, 0)}:
        parts = (bands[tile + 1] - 1) * (100 - percent) // percent + 1
        segment = (found >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        ends = np.searchsorted(segment, np.arange(parts + 1, dtype=np.uint64))
        made.append(name_of(name_of(sums[ends[1:]] - sums[ends[:-1]], np.arange(parts, dtype=np.uint64)), np.uint64(tile)))
    return np.concatenate(made)


def _keyed(shingle: int, percent: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = size_bands(percent, 1)
        for batch in batches:
            for part in by_bytes(batch, CHUNK):
                sets = shingle_sets(part["text"].to_pylist(), shingle)
                if (largest := max(map(len, sets))) >= bands[-2]:
                    bands = size_bands(percent, largest)
                keys = [tile_keys(s, bands, percent).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets]
                names = [int(name_of(s, np.uint64(2)).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets]
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))],
                    ["doc_id", "text_key", "n_shingles", "node", "keys"])
    return of


def _sets(shingle: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each set once per batch, with its bitmap: bit h is the parity of the shingles with hash h."""
        for batch in batches:
            for part in by_bytes(batch, CHUNK):
                nodes = dict(zip(part["node"].to_pylist(), part["text"].to_pylist()))
                sets = shingle_sets(list(nodes.values()), shingle)
                bits = []
                for found in sets:
                    odd = np.bincount((found % np.uint64(64 * PARTS)).astype(np.int64), minlength=64 * PARTS) & 1
                    bits.append(np.packbits(odd.astype(bool)).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(nodes), pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(bits, pa.list_(pa.int64())), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["node", "n", "bits", "shingles"])
    return of


def _batch_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and key, its first node (b null), and a link from it to each other one."""
    for batch in batches:
        lengths = np.diff(batch["keys"].offsets.to_numpy())
        key = batch["keys"].flatten().to_numpy(zero_copy_only=False)
        node = np.repeat(batch["node"].to_numpy(zero_copy_only=False), lengths)
        order = np.lexsort((node, key))
        key, node = key[order], node[order]
        new = np.append(True, key[1:] != key[:-1])[:len(key)]
        other = np.append(True, node[1:] != node[:-1])[:len(key)] | new
        first = node[np.flatnonzero(new)][np.cumsum(new) - 1]
        yield pa.RecordBatch.from_arrays([pa.array(key[other]), pa.array(first[other]), pa.array(node[other], mask=new[other])],
                                         ["key", "a", "b"])


def _joined_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links as they are, and links from the first node of each key to its others; rows come sorted by key."""
    last, centre = None, 0
    for batch in batches:
        linked = batch.filter(batch["b"].is_valid())
        if linked.num_rows:
            yield linked
        single = batch.filter(batch["b"].is_null())
        if not single.num_rows:
            continue
        key, node = single["key"].to_numpy(), single["a"].to_numpy()
        new = np.append(last is None or key[0] != last, key[1:] != key[:-1])
        first = np.where(new, node, centre)[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
        if not new[0]:
            first[:int(np.argmax(new)) if new.any() else len(key)] = centre
        last, centre = key[-1], first[-1]
        other = node != first
        yield pa.RecordBatch.from_arrays([pa.array(c[other]) for c in (key, first, node)], ["key", "a", "b"])


def _compared(percent: int, forest: bool):
    def close(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        """Pairs of one block from different groups whose bitmaps allow them to be similar and that were not refused.

        With ``forest``, groups count as joined once a pair of theirs is named.
        """
        table = pa.Table.from_batches(rows)
        node, root, n = (table[c].to_numpy() for c in ("node", "root", "n"))
        bits = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, PARTS)
        refused, group = table["refused"].to_pylist(), root.copy()
        pairs = []
        for i in range(len(node) - 1):
            rest = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
            rest = rest[100 * np.minimum(n[rest], n[i]) >= percent * np.maximum(n[rest], n[i])]
            total = n[rest] + n[i]
            differ = np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1, dtype=np.int64)
            rest = rest[(100 + percent) * (total - differ) >= 2 * percent * total]
            if refused[i]:
                rest = rest[~np.isin(node[rest], refused[i])]
            if forest and len(rest):
                joined, one = np.unique(group[rest], return_index=True)
                rest = rest[one]
                group[np.isin(group, joined)] = group[i]
            pairs.append(np.stack((np.minimum(node[rest], node[i]), np.maximum(node[rest], node[i]))))
        a, b = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by block."""
        held: list[pa.RecordBatch] = []
        block = None
        for batch in batches:
            names = np.stack([batch[c].to_numpy() for c in ("key", "i", "j")])
            edges = np.flatnonzero((names[:, 1:] != names[:, :-1]).any(axis=0)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
                if held and tuple(names[:, a]) != block:
                    yield close(held)
                    held = []
                block = tuple(names[:, a])
                held.append(batch.slice(a, b - a))
        if held:
            yield close(held)
    return of


def _with_sets(pairs: DataFrame, sets: DataFrame, columns: list[str]) -> DataFrame:
    """``pairs`` (a, b) with ``columns`` of both sets, named a_... and b_...

    A set that many pairs start from is sent to several tasks, each with its share of them.
    """
    fans = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    one = sets.join(fans, sets["node"] == fans["a"]).select("a", F.explode(F.sequence(F.lit(1), F.col("parts"))).alias("deal"),
                                                            *[F.col(c).alias(f"a_{c}") for c in columns])
    two = sets.select(F.col("node").alias("b"), *[F.col(c).alias(f"b_{c}") for c in columns])
    dealt = pairs.join(fans, "a").select("a", "b", (F.pmod(F.xxhash64("b"), "parts") + 1).alias("deal"))
    return dealt.join(two, "b").join(one, ["a", "deal"])


def allowed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of ``pairs`` whose bitmaps allow them to be similar."""
    differ = F.aggregate(F.zip_with("a_bits", "b_bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    total = F.col("a_n") + F.col("b_n")
    return _with_sets(pairs, sets, ["n", "bits"]).filter((100 + percent) * (total - differ) >= 2 * percent * total).select(
        "a", "b").distinct()


def judged(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of ``pairs`` and whether they are similar (``linked``); only their own sets are sent."""
    needed = likely_in(sets.select("node", "n", "shingles"), ["node"], pairs.select(F.explode(F.array("a", "b")).alias("of")), ["of"])
    linked = (100 + percent) * F.size(F.array_intersect("a_shingles", "b_shingles")) >= percent * (F.col("a_n") + F.col("b_n"))
    return _with_sets(pairs, needed, ["n", "shingles"]).select("a", "b", linked.alias("linked")).distinct()


def similar_documents(docs: DataFrame, *, shingle: int = 3, percent: int = 90) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, n_shingles, component_id, root.

    Two documents are linked when the shingles they share are at least
    ``percent`` (50 to 99) hundredths of those that either has. component_id is the
    smallest doc_id reachable over links, and ``root`` tells components apart.
    Letters A-Z are lower-cased. A text of fewer than ``shingle`` words is one
    shingle; null, empty and blank texts have none and are linked with nothing.
    Rows with a null doc_id link like others but never name a component.
    Shingles and sets are known by 64-bit hashes. Only ``doc_id`` and ``text``
    are read.
    """
    if not 50 <= percent <= 99:
        raise ValueError("percent must be 50 to 99")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_key(docs).alias("text_key"), text_of(docs).cast("binary").alias("text"))
    rows = saved(texts.mapInArrow(
        _keyed(shingle, percent), f"doc_id {id_type}, text_key long, n_shingles long, node long, keys array<long>"), "rows")
    links = saved(rows.filter("n_shingles > 0").select("node", "keys").mapInArrow(_batch_stars, "key long, a long, b long")
                  .repartition(F.coalesce("b", "key")).sortWithinPartitions("key")
                  .mapInArrow(_joined_stars, "key long, a long, b long"), "links")
    pairs = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    chosen = saved(rows.join(wanted, "node").groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("of")).select(
        "node", F.col("of.doc_id").alias("of_id"), F.col("of.text_key").alias("of_key")), "chosen")
    needed = likely_in(texts, ["doc_id", "text_key"], chosen, ["of_id", "of_key"])
    on = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key"))
    sets = saved(needed.join(chosen, on).select("node", "text").mapInArrow(
        _sets(shingle), "node long, n long, bits array<long>, shingles array<long>"), "sets")
    found = saved(judged(saved(allowed(pairs, sets, percent), "allowed"), sets, percent), "judged")
    roots = saved(connected_components(found.filter("linked").select("a", "b")), "roots")
    roots = _joined_rest(links, found.filter("not linked").select("a", "b"), sets, roots, percent)
    named = rows.select("doc_id", "text_key", "n_shingles", "node").join(
        roots.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left").withColumn("root", F.coalesce("root", "node"))
    first = named.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("root", "of_root")
    return named.join(first, F.col("root") == F.col("of_root"), "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("first_id")).alias("component_id"),
        "root")


def _joined_rest(links: DataFrame, refused: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """``roots`` after comparing the sets of keys that still lie in several components.

    ``refused`` are pairs (a, b) that are not similar though their bitmaps allow it.
    """
    def root_of(column: str) -> DataFrame:
        return roots.select(F.col("node").alias(column), F.col("root").alias(f"{column}_root"))

    apart = (links.join(root_of("a"), "a", "left").join(root_of("b"), "b", "left")
             .filter(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("key").distinct())
    members = links.join(apart, "key").select("key", F.explode(F.array("a", "b")).alias("node")).distinct()
    figures = sets.select("node", "n", "bits").dropDuplicates(["node"])
    for turn in range(FOREST_ROUNDS + 1):
        members = saved(members.select("key", "node").join(roots, "node", "left")
                        .select("key", "node", F.coalesce("root", "node").alias("root")), "members")
        # Two sets were compared already.
        blocks = (members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("sets"),
                                             F.min("root").alias("low"), F.max("root").alias("high"))
                  .filter("sets > 2 and low < high").select("key", "blocks"))
        dealt = members.join(blocks, "key").withColumn("i", F.pmod(F.xxhash64("node"), "blocks")).withColumn(
            "other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        against = refused.union(refused.select("b", "a")).groupBy(F.col("a").alias("node")).agg(F.collect_set("b").alias("refused"))
        tiles = dealt.select("key", F.least("i", "other").alias("i"), F.greatest("i", "other").alias("j"), "node", "root").join(
            figures.join(against, "node", "left"), "node")
        found = tiles.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "node").select(
            "key", "i", "j", "node", "root", "n", "bits", "refused").mapInArrow(
            _compared(percent, turn < FOREST_ROUNDS), "a long, b long").distinct()
        found = saved(judged(saved(found, "found"), sets, percent), "judged")
        if found.isEmpty():
            break
        roots = saved(connected_components(found.filter("linked").select("a", "b").union(roots.filter("node != root"))), "roots")
        again = found.filter("not linked").select("a", "b")
        if again.isEmpty():
            break
        refused = refused.union(again)
    return roots
