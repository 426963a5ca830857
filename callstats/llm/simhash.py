"""Near duplicates by SimHash, with neighbours found through a Golay code.

A fingerprint's 64 bits are read as three segments of the binary Golay code of
23 bits, whose 4096 codewords lie so that every word is at most 3 bits from
exactly one. Two fingerprints that differ in at most 4 bits have two segments
that differ in at most 2 bits together. Those errors are 1 and 1, or 2 in
one segment:

- one bit apart: the codeword nearest to one word is at most 4 bits from the other;
- two bits apart: so is the codeword nearest to the word half-way.

So each pair of segments gives keys that combine the nearest codeword of one
with each codeword within 4 bits of the other, about ten per pair, and any two
such fingerprints share a key. Fingerprints that meet in a key are verified by
their real distance. Equal fingerprints are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstats.llm.common import text_key
from callstats.operators.components import connected_components
from callstats.sources.scratch import saved

#: Generator polynomial of the binary Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
#: First bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 4


def simhash(text: str | None, shingle: int = 4) -> int:
    """The 64-bit fingerprint of a text's word shingles (0 without words)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    first = np.concatenate(([0], ends[:len(last) - 1]))
    digest = xxhash.xxh64_digest
    made = b"".join([digest(line[a:b], 42) for a, b in zip(first.tolist(), (last - 1).tolist())])
    hashes = np.frombuffer(made, np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        votes += np.unpackbits(hashes[at:at + 65_536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def _fingerprints(shingle: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array([simhash(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(made.view(np.int64))],
                ["doc_id", "text_key", "bits"])
    return of


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words modulo the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


@cache
def error_table() -> np.ndarray:
    """For each remainder, the words of weight up to 4 that have it, lightest first, padded by -1."""
    words = np.array([sum(1 << b for b in bits) for k in range(5) for bits in combinations(range(23), k)])
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, np.int64)
    for word, rest in zip(words.tolist(), syndromes(words).tolist()):
        table[rest, used[rest]] = word
        used[rest] += 1
    return table


def golay_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of every key of the fingerprints ``bits`` (uint64)."""
    near, wide = [], []
    for first, width in SEGMENTS:
        word = (bits >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        errors = error_table()[syndromes(word)]
        index = np.where(errors >= 0, (word[:, None] ^ errors) >> 11, -1)
        near.append(index[:, 0])
        wide.append(index)
    rows, keys = [], []
    for pair, (i, j) in enumerate(combinations(range(3), 2)):
        for a, b, skip in ((wide[i], near[j][:, None], 0), (near[i][:, None], wide[j], 1)):
            key = np.where((a >= 0) & (b >= 0), pair << 24 | a << 12 | b, -1)[:, skip:]
            row, col = np.nonzero(key >= 0)
            rows.append(row)
            keys.append(key[row, col])
    return np.concatenate(rows), np.concatenate(keys)


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch["bits"].to_numpy(zero_copy_only=False)
        for at in range(0, len(bits), 50_000):
            part = bits[at:at + 50_000]
            row, key = golay_keys(part.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int32)), pa.array(part[row])], ["key", "bits"])


def spanning_links(bits: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join whatever a chain of close fingerprints joins, one fewer than its members."""
    left, links = bits, []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            here = reached.pop()
            close = np.bitwise_count(left ^ here) <= distance
            if close.any():
                found, left = left[close], left[~close]
                links += [(here, x) for x in found]
                reached += list(found)
    return links


def _links(distance: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches come sorted by key; the last key of one may go on in the next."""
        keys, bits = np.empty(0, np.int32), np.empty(0, np.uint64)

        def close(keys, bits):
            starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            sizes = np.diff(np.append(starts, len(keys)))
            two = starts[sizes == 2]
            two = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= distance]
            more = [x for s, n in zip(starts[sizes > 2], sizes[sizes > 2])
                    for x in spanning_links(bits[s:s + n], distance)]
            a = np.concatenate((bits[two], np.array([x for x, _ in more], np.uint64)))
            b = np.concatenate((bits[two + 1], np.array([x for _, x in more], np.uint64)))
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            keys = np.concatenate((keys, batch["key"].to_numpy(zero_copy_only=False)))
            bits = np.concatenate((bits, batch["bits"].to_numpy(zero_copy_only=False).view(np.uint64)))
            if len(keys) and keys[0] != keys[-1]:
                cut = int(np.searchsorted(keys, keys[-1]))
                yield close(keys[:cut], bits[:cut])
                keys, bits = keys[cut:], bits[cut:]
        if len(keys):
            yield close(keys, bits)
    return of


def near_duplicates(docs: DataFrame, *, shingle: int = 4, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, bits, fingerprint, component_id, root.

    Documents are linked when their fingerprints differ in at most ``distance``
    (0 to 4) bits; component_id is the smallest doc_id reachable over links.
    Letters A-Z are lower-cased and words joined by one space. A text of fewer
    words is one shingle; null, empty and blank texts have fingerprint 0 and are
    linked like any other. Rows with a null doc_id link like others but never
    name a component, unless all of its ids are null; ``root`` tells such
    components apart. Only ``doc_id`` and
    ``text`` are read.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}")
    rows = saved(docs.select("doc_id", text_key(docs).alias("text_key"), "text").mapInArrow(
        _fingerprints(shingle), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, bits long"),
        "fingerprints")
    nodes = saved(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "nodes")
    keys = nodes.select("bits").mapInArrow(_key_rows, "key int, bits long")
    links = (keys.repartition("key").sortWithinPartitions("key")
             .mapInArrow(_links(distance), "a long, b long"))
    roots = connected_components(links)
    named = nodes.join(roots, nodes["bits"] == roots["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    named = saved(named, "named")
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rows.join(named.join(names, "root").select("bits", "component_id", "root"), "bits")
    return found.select("doc_id", "text_key", "bits", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                        "component_id", "root")
