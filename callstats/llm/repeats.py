"""Remove long passages that occur elsewhere, by the longest factor that occurs before each position.

Only strings that can recur are put in suffix order. The hashes of short grams
pick an anchor in every window of ``length`` bytes: the gram with the smallest
hash. Equal windows have equal anchors, so a window whose anchor occurs once in
all texts is unique. Stretches of windows with a recurring anchor go to the
task that owns it. There the positions are put in suffix order, by the ``length``
bytes that follow and then by place in the corpus. The longest factor that also
starts earlier is shared with the nearest entry of a smaller place, before or
after in that order. A window whose factor fills it is a later copy.

An anchor with many different neighbours is not matched in one task. Equal
windows hold their anchor at the same place, so they also share the bytes around
it, and those deal the windows of a frequent anchor to different owners.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstats.llm.common import saved, text_of

GRAM = 64
#: Parts into which the windows of a frequent anchor are cut, by where they hold it.
PARTS = 4
#: Bytes of texts hashed together.
CHUNK = 1 << 19
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(5)
BYTE_CODES = _rng.integers(0, 1 << 63, 256, np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


UP = _powers(int(MULTIPLIER), 2 * CHUNK)
DOWN = _powers(pow(int(MULTIPLIER), -1, 1 << 64), 2 * CHUNK)


def gram_hashes(data: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A 64-bit hash of the ``gram`` bytes from each position of at most 2 * CHUNK bytes."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * UP[:len(data)], dtype=np.uint64)))
    made = (sums[gram:] - sums[:-gram]) * DOWN[:len(data) - gram + 1]
    made ^= made >> np.uint64(29)
    made *= MULTIPLIER
    return made ^ made >> np.uint64(32)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each position."""
    rows = -(-len(values) // width) + 1
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    square = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(square, axis=1).ravel()
    behind = np.minimum.accumulate(square[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(texts: list[bytes], length: int) -> Iterator[tuple[int, int, int, int, int, bool]]:
    """(text, first window, last window, anchor, its first place, whether it occurs twice in the stretch)."""
    width = length - GRAM + 1
    pieces = [(i, at, t[at:at + CHUNK + length - 1]) for i, t in enumerate(texts)
              for at in range(0, max(0, len(t) - length + 1), CHUNK)]
    group: list[tuple[int, int, bytes]] = []
    for piece in [*pieces, None]:
        if group and (piece is None or sum(len(p[2]) for p in group) + len(piece[2]) > CHUNK + length):
            data = np.frombuffer(b"".join(p[2] for p in group), np.uint8)
            ends = np.cumsum([len(p[2]) for p in group])
            starts = ends - [len(p[2]) for p in group]
            grams = gram_hashes(data)
            anchor = sliding_min(grams, width)
            new = np.append(True, anchor[1:] != anchor[:-1])
            new[starts] = True
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(anchor)) - 1
            owner = np.searchsorted(ends, first, side="right")
            last = np.minimum(last, ends[owner] - length)
            real = last >= first
            first, last, owner = first[real], last[real], owner[real]
            # Texts that repeat themselves closely give stretches of any length.
            count = (last - first) // width + 1
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            first, last, owner = np.repeat(first, count) + step * width, np.repeat(last, count), np.repeat(owner, count)
            last = np.minimum(last, first + width - 1)
            marks = anchor[first][:, None]
            left = (grams[first[:, None] + np.arange(width)] == marks).argmax(axis=1)
            right = width - 1 - (grams[last[:, None] + np.arange(width - 1, -1, -1)] == marks).argmax(axis=1)
            shift = np.array([at for _, at, _ in group]) - starts
            yield from zip(np.array([i for i, _, _ in group])[owner].tolist(), (first + shift[owner]).tolist(),
                           (last + shift[owner]).tolist(), anchor[first].view(np.int64).tolist(),
                           (first + left + shift[owner]).tolist(), (first + left != last + right).tolist())
            group = []
        if piece:
            group.append(piece)


def parted(data: bytes, a: int, b: int, anchor: int, at: int, length: int) -> list[tuple[int, int, int]]:
    """(first window, last window, owner) of the parts of the windows ``a`` to ``b``, which hold ``anchor`` from ``at``.

    Windows that hold it once are owned by what all windows of their part have
    in common. Those that hold it more often, as in periodic text, stay together.
    """
    gram, step = data[at:at + GRAM], (length - GRAM) // PARTS + 1
    made: list[tuple[int, int, int]] = []
    while a <= b and at >= 0:
        after = data.find(gram, at + 1, b + length)
        both = b + 1 if after < 0 else after + GRAM - length
        while a <= min(b, at, both - 1):
            part = (at - a) // step
            edge = at - part * step
            last = min(b, both - 1, edge)
            common = data[edge:edge - step + 1 + length]
            made.append((a, last, anchor ^ xxhash.xxh3_64_intdigest(common, part + 1) - (1 << 63)))
            a = last + 1
        if a <= min(b, at):
            first = made.pop()[0] if made and made[-1][2] == anchor else a
            made.append((first, min(b, at), anchor))
            a = min(b, at) + 1
        at = after
    return made


def _anchors(length: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t.as_py().encode() for t in part["text"]]
                found: list[list[int]] = [[] for _ in texts]
                for i, _, _, anchor, _, twice in stretches(texts, length):
                    found[i] += [anchor] * (1 + twice)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(found, pa.list_(pa.int64()))], ["id", "anchors"])
    return of


def _cut(length: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches with a recurring anchor: where they start and a key of their bytes."""
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t.as_py().encode() for t in part["text"]]
                shared, frequent = ([set(s.as_py()) for s in part[c]] for c in ("shared", "frequent"))
                found: list[list[dict]] = [[] for _ in texts]
                for i, first, last, anchor, place, _ in stretches(texts, length):
                    if anchor not in shared[i]:
                        continue
                    parts = [(first, last, anchor)]
                    if anchor in frequent[i]:
                        parts = parted(texts[i], first, last, anchor, place, length)
                    for a, b, owner in parts:
                        key = xxhash.xxh3_64_intdigest(texts[i][a:b + length]) - (1 << 63)
                        found[i].append({"start": a, "end": b + length, "anchor": owner, "key": key})
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["id"], part["text"], pa.array(found, STRETCHES)], ["doc_id", "id", "text", "cuts"])
    return of


STRETCHES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("anchor", pa.int64()), ("key", pa.int64())]))
CUTS = "cuts array<struct<start: long, end: long, anchor: long, key: long>>"


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each stretch, once per batch, with its number and first place there."""
    for batch in batches:
        id_type = batch.schema.field("doc_id").type
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            found: dict[tuple[int, int], list] = {}
            for doc_id, text, cuts in zip(part["doc_id"].to_pylist(), part["text"], part["cuts"].to_pylist()):
                data = text.as_py().encode()
                for c in cuts:
                    place = (doc_id is None, doc_id, c["start"])
                    seen = found.setdefault((c["anchor"], c["key"]), [0, place, data[c["start"]:c["end"]]])
                    seen[0] += 1
                    seen[1] = min(seen[1], place)
            rows = [(a, k, n, p[1], p[2], b) for (a, k), (n, p, b) in found.items()]
            cols = list(zip(*rows)) or [()] * 6
            types = [pa.int64(), pa.int64(), pa.int64(), id_type, pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types)],
                                             ["anchor", "key", "n", "first_id", "first_start", "bytes"])


def suffix_ranks(data: np.ndarray, length: int) -> dict[int, np.ndarray]:
    """Ranks of the bytes from each position, by doubling: for GRAM bytes, twice as many, and so on to ``length``."""
    wide = np.lib.stride_tricks.sliding_window_view(data, 8)
    rank = np.unique(np.ascontiguousarray(wide).view(">u8").ravel().astype(np.uint64), return_inverse=True)[1].astype(np.uint64)
    known, made = 8, {}
    while known < length:
        step = min(known, length - known)
        rank = np.unique(rank[:-step] << np.uint64(32) | rank[step:], return_inverse=True)[1].astype(np.uint64)
        known += step
        if known >= GRAM:
            made[known] = rank.astype(np.uint32)
    return made


def common_bytes(ranks: dict[int, np.ndarray], suffixes: np.ndarray) -> np.ndarray:
    """What each suffix shares with the one before it: all ``length`` bytes, or as many whole grams as the ranks tell."""
    length = max(ranks)
    shared = np.zeros(len(suffixes), np.int64)
    same = ranks[length][suffixes[1:]] == ranks[length][suffixes[:-1]]
    shared[1:][same] = length
    rest = np.flatnonzero(~same) + 1
    for width in sorted(ranks, reverse=True)[1:]:
        fits = rest[shared[rest] + width <= length]
        far = shared[fits]
        shared[fits[ranks[width][suffixes[fits] + far] == ranks[width][suffixes[fits - 1] + far]]] += width
    return shared


def before_smaller(places: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Bytes shared with the nearest entry before each one that has a smaller place; 0 if there is none.

    ``shared`` is what neighbours have in common. An entry skips those with
    larger places by their own nearest ones, until nothing is shared.
    """
    shared, at = shared.copy(), np.arange(len(places)) - 1
    shared[:1] = 0
    going = np.flatnonzero(shared)
    going = going[places[at[going]] > places[going]]
    while len(going):
        passed = at[going]
        shared[going], at[going] = np.minimum(shared[going], shared[passed]), at[passed]
        going = going[shared[going] > 0]
        going = going[places[at[going]] > places[going]]
    return shared


def longest_previous(places: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Length of the longest factor from each entry of the suffix order that also starts at a smaller place."""
    behind = np.append(shared[1:], 0)[::-1]
    return np.maximum(before_smaller(places, shared), before_smaller(places[::-1], behind)[::-1])


def _ranges(flags: np.ndarray) -> list[int]:
    """First and last positions of the runs of true flags, one after the other."""
    edge = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    edge[1::2] -= 1
    return edge.tolist()


def match(slices: list[tuple], length: int) -> list[tuple[list[int], list[int]]]:
    """For each (n, first_id, first_start, bytes): windows that occur elsewhere; those that occur earlier."""
    order = sorted(range(len(slices)), key=lambda i: (slices[i][1] is None, slices[i][1] or 0, slices[i][2]))
    data = np.frombuffer(b"".join(slices[i][3] for i in order), np.uint8)
    sizes = np.array([len(slices[i][3]) for i in order])
    ends = np.cumsum(sizes)
    ranks = suffix_ranks(data, length)
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, ends - sizes, 1)
    np.add.at(inside, ends - length + 1, -1)
    windows = np.flatnonzero(np.cumsum(inside)[:len(ranks[length])])
    suffixes = windows[np.argsort(ranks[length][windows], kind="stable")]
    shared = common_bytes(ranks, suffixes)
    earlier, other = np.zeros(len(data), bool), np.zeros(len(data), bool)
    earlier[suffixes] = longest_previous(suffixes, shared) == length
    # The longest factor that starts anywhere else is shared with a neighbour.
    other[suffixes] = np.maximum(shared, np.append(shared[1:], 0)) == length
    made: list = [None] * len(slices)
    for i, a, b in zip(order, (ends - sizes).tolist(), (ends - length + 1).tolist()):
        made[i] = (_ranges(other[a:b] | (slices[i][0] > 1)), _ranges(earlier[a:b]))
    return made


def _matched(length: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor and key; groups of one anchor are matched whole."""
        held: dict[tuple[int, int], list] = {}
        size, last = 0, None

        def close(id_type):
            found = match([tuple(v) for v in held.values()], length)
            return pa.RecordBatch.from_arrays([
                pa.array([a for a, _ in held], pa.int64()), pa.array([k for _, k in held], pa.int64()),
                pa.array([v[1] for v in held.values()], id_type), pa.array([v[2] for v in held.values()], pa.int64()),
                pa.array([x for x, _ in found], pa.list_(pa.int64())), pa.array([x for _, x in found], pa.list_(pa.int64()))],
                ["anchor", "key", "first_id", "first_start", "anywhere", "earlier"])

        id_type = None
        for batch in batches:
            id_type = batch.schema.field("first_id").type
            for anchor, key, n, first_id, first_start, data in zip(*[c.to_pylist() for c in batch.columns]):
                if size > CHUNK and anchor != last:
                    yield close(id_type)
                    held, size = {}, 0
                last = anchor
                if seen := held.get((anchor, key)):
                    seen[0] += n
                    seen[1:3] = min(seen[1:3], [first_id, first_start], key=lambda p: (p[0] is None, p[0] or 0, p[1]))
                else:
                    held[anchor, key] = [n, first_id, first_start, data]
                    size += len(data)
        if held:
            yield close(id_type)
    return of


def _removed(length: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"], batch["found"].to_pylist()):
                data = text.as_py().encode()
                spans: list[list[int]] = []
                for a, b in sorted((f["start"] + a, f["start"] + b + length) for f in found or []
                                   for a, b in zip(f["windows"][::2], f["windows"][1::2])):
                    if spans and a <= spans[-1][1]:
                        spans[-1][1] = max(b, spans[-1][1])
                    else:
                        spans.append([a, b])
                kept = b"".join(data[a:b] for a, b in zip([0, *[s[1] for s in spans]], [*[s[0] for s in spans], len(data)]))
                rows.append((len(data), spans, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([r[0] for r in rows], pa.int64()),
                 pa.array([r[1] for r in rows], pa.list_(pa.list_(pa.int64()))), pa.array([r[2] for r in rows], pa.string())],
                ["doc_id", "n_bytes", "spans", "kept_sha256"])
    return of


def repeated_passages(docs: DataFrame, *, length: int = 400, keep_first: bool = True,
                      frequent: int = 1000) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, spans, kept_sha256.

    ``spans`` are the byte ranges [start, end) covered by strings of ``length``
    bytes that also start elsewhere, in another text or the same one; with
    ``keep_first`` only where they start at an earlier place, by doc_id and
    position. Matches lie within single documents and are judged on the texts
    as they came. kept_sha256 is the digest of the remaining bytes. Null and
    short texts keep all they have. Only ``doc_id`` and ``text`` are read. The
    windows of anchors that occur more than ``frequent`` times are dealt to
    several tasks; this changes no result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.md5(text_of(docs)).alias("id"), text_of(docs).alias("text"))
    anchors = saved(texts.select("id", "text").mapInArrow(_anchors(length), "id string, anchors array<long>"), "anchors")
    every = anchors.select("id", F.explode("anchors").alias("anchor"))
    shared = every.groupBy("anchor").count().filter("count > 1").select(
        "anchor", F.when(F.col("count") > frequent, F.col("anchor")).alias("often"))
    wanted = saved(every.distinct().join(shared, "anchor").groupBy("id").agg(
        F.collect_list("anchor").alias("shared"), F.collect_list("often").alias("frequent")), "wanted")
    joined = texts.join(wanted, "id", "left")
    # Texts without a recurring anchor are done; the others are cut at theirs.
    marked = saved(joined.select("doc_id", "id", F.when(F.col("shared").isNotNull(), F.col("text")).alias("text"), "shared", "frequent",
                                 F.octet_length("text").cast("long").alias("n_bytes"),
                                 F.when(F.col("shared").isNull(), F.sha2("text", 256)).alias("kept_sha256")), "marked")
    cut = saved(marked.filter("shared is not null").select("doc_id", "id", "text", "shared", "frequent")
                .mapInArrow(_cut(length), f"doc_id {id_type}, id string, text string, {CUTS}"), "cut")
    slices = cut.select("doc_id", "text", "cuts").mapInArrow(
        _slices, f"anchor long, key long, n long, first_id {id_type}, first_start long, bytes binary")
    matched = slices.repartition("anchor").sortWithinPartitions("anchor", "key").mapInArrow(
        _matched(length), f"anchor long, key long, first_id {id_type}, first_start long, anywhere array<long>, earlier array<long>")
    places = cut.select("doc_id", "id", F.inline("cuts")).distinct()
    first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("start") == F.col("first_start"))
    windows = F.when(first & F.lit(keep_first), F.col("earlier")).otherwise(F.col("anywhere"))
    found = (places.join(matched, ["anchor", "key"]).select("doc_id", "id", "start", windows.alias("windows"))
             .filter("size(windows) > 0").groupBy("doc_id", "id").agg(F.collect_list(F.struct("start", "windows")).alias("found"))
             .withColumnsRenamed({"doc_id": "of", "id": "of_text"}))
    on = cut["doc_id"].eqNullSafe(found["of"]) & (cut["id"] == found["of_text"])
    removed = cut.select("doc_id", "id", "text").join(found, on, "left").select("doc_id", "text", "found").mapInArrow(
        _removed(length), f"doc_id {id_type}, n_bytes long, spans array<array<long>>, kept_sha256 string")
    whole = marked.filter("shared is null").select(
        "doc_id", "n_bytes", F.array().cast("array<array<long>>").alias("spans"), "kept_sha256")
    return removed.unionByName(whole)
