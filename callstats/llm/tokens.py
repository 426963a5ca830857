"""Token counts by joining piece counts of distinct pre-tokens to document frequencies.

Texts are split by the tokenizer's own pattern into pre-tokens, which it encodes
one by one. Documents are held in blocks: a block lists its distinct pre-tokens
once, and each of its documents as frequencies over that list. The lists, cut
by the pre-token's hash, meet in the tasks that own a hash: there each
distinct pre-token is counted once and every block gets its counts back. A
block's counts times its frequencies are the token counts. Only blocks are
shuffled, never a row per document and word, and no token ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstats.llm.common import saved

#: How byte-level tokenizers split text before they merge bytes.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of text after which a block is closed.
BLOCK_CHARS = 24_000_000
#: Lists that each block's pre-tokens are cut into; each is cut further once for every SLICES blocks.
SLICES = 64


@cache
def loaded(path: str):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return tokenizer, special


def pieces(path: str, pre_tokens: list[str]) -> np.ndarray:
    """Number of tokens of each pre-token, which may be a special string."""
    tokenizer, _ = loaded(path)
    return np.array([len(x.ids) for x in tokenizer.encode_batch_fast(pre_tokens, add_special_tokens=False)], np.uint32)


def splitter(path: str):
    """A function that splits a text as the tokenizer does, special strings kept whole."""
    import regex
    _, special = loaded(path)
    find = regex.compile(PRE_TOKEN).findall
    if not special:
        return find
    cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split

    def split(text: str) -> list[str]:
        if not any(s in text for s in special):
            return find(text)
        return [w for i, part in enumerate(cut(text)) for w in ([part] if i % 2 else find(part))]
    return split


BLOCK = "block string, slice int, words array<string>, places binary, doc_ids array<{id}>, n_bytes array<long>, freqs binary"


def planes(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed with their first bytes together."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unplaned(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _blocks(path: str, block_chars: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        from pyspark import TaskContext
        split = splitter(path)
        part, number = TaskContext.get().partitionId(), 0

        def close(ids, id_type, sizes, lengths, docs, known):
            name = f"{part}-{number}"
            words = np.array(list(known), object)
            owner = np.fromiter((xxhash.xxh32_intdigest(w) % SLICES for w in known), np.int64, len(known))
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(SLICES + 1))
            rows = [(s, order[a:b]) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            none = len(rows)
            freqs = planes(np.concatenate([np.array([len(lengths)]), np.array(lengths), *docs]))
            return pa.RecordBatch.from_arrays([
                pa.array([name] * (none + 1)), pa.array([s for s, _ in rows] + [-1], pa.int32()),
                pa.array([words[o].tolist() for _, o in rows] + [None], pa.list_(pa.string())),
                pa.array([planes(o) for _, o in rows] + [None], pa.binary()),
                pa.array([None] * none + [ids], pa.list_(id_type)), pa.array([None] * none + [sizes], pa.list_(pa.int64())),
                pa.array([None] * none + [freqs], pa.binary())],
                ["block", "slice", "words", "places", "doc_ids", "n_bytes", "freqs"])

        known: dict[str, int] = {}
        ids, sizes, lengths, docs, chars, id_type = [], [], [], [], 0, None
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                at = np.array([known.setdefault(w, len(known)) for w in split(text)], np.int64)
                word, times = np.unique(at, return_counts=True)
                ids.append(doc_id)
                sizes.append(len(text.encode()))
                lengths.append(len(word))
                docs += [np.diff(word, prepend=0), times]
                chars += len(text)
                if chars > block_chars:
                    yield close(ids, id_type, sizes, lengths, docs, known)
                    known, number, chars = {}, number + 1, 0
                    ids, sizes, lengths, docs = [], [], [], []
        if ids:
            yield close(ids, id_type, sizes, lengths, docs, known)
    return of


def _cut_further(parts: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each list in ``parts`` lists, by another part of the pre-token's hash."""
        import xxhash
        for batch in batches:
            rows = []
            for block, number, words, places in zip(*[c.to_pylist() for c in batch.columns]):
                owner = np.array([xxhash.xxh32_intdigest(w) // SLICES % parts for w in words])
                words, places = np.array(words, object), unplaned(places)
                rows += [(block, number * parts + int(p), words[owner == p].tolist(), planes(places[owner == p]))
                         for p in np.unique(owner)]
            types = [pa.string(), pa.int32(), pa.list_(pa.string()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["block", "slice", "words", "places"])
    return of


def word_lists(blocks: DataFrame) -> DataFrame:
    """The blocks' lists of pre-tokens; more blocks are cut into more slices, so that a slice stays small."""
    lists = blocks.filter("slice >= 0").select("block", "slice", "words", "places")
    parts = -(-blocks.filter("slice = -1").count() // SLICES)
    return lists if parts <= 1 else lists.mapInArrow(_cut_further(parts), lists.schema)


def _counted(path: str):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each distinct pre-token of the task's slices is counted once, then looked up."""
        counts: dict[str, int] = {}
        owner = None
        for batch in batches:
            made = []
            for part, words in zip(batch["slice"].to_pylist(), batch["words"]):
                if part != owner:
                    counts, owner = {}, part
                words = words.as_py()
                new = [w for w in words if w not in counts]
                counts.update(zip(new, pieces(path, new).tolist()))
                made.append(planes(np.array([counts[w] for w in words])))
            yield pa.RecordBatch.from_arrays([batch["block"], batch["places"], pa.array(made, pa.binary())],
                                             ["block", "places", "pieces"])
    return of


def _summed(limit: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                counts = [(unplaned(x["places"]), unplaned(x["pieces"])) for x in batch["counts"][i].as_py() or []]
                each = np.zeros(sum(len(p) for p, _ in counts), np.int64)
                for place, n in counts:
                    each[place] = n
                freqs = unplaned(batch["freqs"][i].as_py()).astype(np.int64)
                docs = int(freqs[0])
                totals, at = np.zeros(docs, np.int64), docs + 1
                for d, n in enumerate(freqs[1:docs + 1].tolist()):
                    totals[d] = each[np.cumsum(freqs[at:at + n])] @ freqs[at + n:at + 2 * n]
                    at += 2 * n
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][i].values, batch["n_bytes"][i].values, pa.array(totals), pa.array(totals > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"])
    return of


def count_tokens(docs: DataFrame, tokenizer_path: str, *, limit: int = 512, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, over_limit.

    For byte-level BPE tokenizers of the ``tokenizers`` library. Counts equal
    its own of the whole text without added tokens; special strings inside a
    text count as one token, as it does by default. Null and empty texts have
    none. Repeated rows are counted each; an empty table gives no rows. Only
    ``doc_id`` and ``text`` are read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = saved(docs.select("doc_id", "text").mapInArrow(_blocks(tokenizer_path, block_chars), BLOCK.format(id=id_type)), "blocks")
    counted = (word_lists(blocks).repartition("slice").sortWithinPartitions("slice")
               .mapInArrow(_counted(tokenizer_path), "block string, places binary, pieces binary"))
    per_block = counted.groupBy("block").agg(F.collect_list(F.struct("places", "pieces")).alias("counts"))
    joined = blocks.filter("slice = -1").select("block", "doc_ids", "n_bytes", "freqs").join(per_block, "block", "left")
    return joined.select("doc_ids", "n_bytes", "freqs", "counts").mapInArrow(
        _summed(limit), f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
