"""Pack documents into token sequences along a space-filling curve.

The words of a document are hashed into a fixed vector, which a fixed random
matrix projects to four dimensions. The position on a Hilbert curve through
those dimensions puts documents with like words near each other. Sorted by it
in ranges, each task joins its documents into one token stream and cuts it into
full sequences, so neighbours on the curve share a sequence. The rest of a
range goes into sequences whose lengths are powers of two, without padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstats.llm.common import by_bytes, saved

DIMS, BITS, BUCKETS = 4, 12, 256
#: Bytes of ids that are sorted in one range.
RANGE_BYTES = 32 << 20
#: Words whose ids a worker keeps before it puts them aside; it forgets those it put aside before.
KNOWN_WORDS = 200_000
#: Marks that a tokenizer of words cuts off a word's end.
MARKS = ".,;:!?*#$%&"
#: Stands for a character that is not part of a run of letters.
APART = "\0"
#: Letters that merge with each other when text is normalised.
JAMO = range(0x1100, 0x1200)
#: Bytes of text that are encoded at once.
TEXT_BYTES = 1 << 20


@cache
def word_tokenizer(path: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def id_kind(path: str) -> str:
    """Two bytes hold the ids of most tokenizers of words; four hold any."""
    return "<u2" if word_tokenizer(path).get_vocab_size() <= 1 << 16 else "<u4"


class Spelling(dict):
    """How a tokenizer spells each letter before it looks for tokens, for ``str.translate``.

    Characters that it does not keep in one piece with the letters around them become ``APART``.
    """

    def __init__(self, tokenizer):
        super().__init__({ord(" "): " "})
        self.tokenizer = tokenizer

    def pieces(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def __missing__(self, code: int) -> str:
        made = self.pieces(f"a{chr(code)}a") if chr(code).isalpha() and code not in JAMO else []
        self[code] = made[0][1:-1] if len(made) == 1 else APART
        return self[code]


class WordIds(dict):
    """Token ids of words, as little-endian bytes, each word encoded once.

    For tokenizers that drop white space and mark word ends, such as those with
    the suffix ``</w>``. A run of letters goes straight to the tokenizer's model,
    once for all marks that follow it; other words go through the whole tokenizer.
    Frequent words come back before they are forgotten, so memory stays small.
    """

    def __init__(self, path: str):
        self.tokenizer = word_tokenizer(path)
        self.aside: dict[str, bytes] = {}
        self.kind = id_kind(path)
        self.spelling = Spelling(self.tokenizer)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = [s.encode().lower().decode() for s in special]
        self.has_runs = (self.spelling.pieces("a" + MARKS) == ["a", MARKS]
                         and all(APART in s.rstrip(MARKS).translate(self.spelling) for s in special))

    def _put(self, words: list[str], ids: list[int], sizes: list[int]) -> None:
        """Keep the ids of ``words``, which follow each other in ``ids``."""
        made = np.array(ids, self.kind)
        ends = (made.itemsize * np.cumsum(sizes, dtype=np.int64)).tolist()
        made = made.tobytes()
        self.update(zip(words, [made[a:b] for a, b in zip([0, *ends], ends)]))

    def learn(self, new: list[str]) -> None:
        """Encode words that are not known yet, or take back those put aside."""
        if len(self) > KNOWN_WORDS:
            self.aside = dict(self)
            self.clear()
        back = {w: self.aside[w] for w in new if w in self.aside}
        self.update(back)
        new = [w for w in new if w not in back]
        whole, marked = new, []
        if self.has_runs:
            runs = [w.rstrip(MARKS) for w in new]
            spelt = " ".join(runs).translate(self.spelling).split(" ")
            letters = {r: s for r, s in zip(runs, spelt) if APART not in s and r not in self}
            ids, sizes, tokenize = [], [], self.tokenizer.model.tokenize
            for run in letters.values():
                found = tokenize(run)
                ids += [t.id for t in found]
                sizes.append(len(found))
            self._put(list(letters), ids, sizes)
            whole = [w for w, s in zip(new, spelt) if APART in s]
            marked = [(w, r) for w, r, s in zip(new, runs, spelt) if w != r and APART not in s]
            whole += {w[len(r):] for w, r in marked} - set(whole)
        made = [x.ids for x in self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)]
        self._put(whole, [i for ids in made for i in ids], [len(ids) for ids in made])
        for w, r in marked:
            self[w] = self[r] + self[w[len(r):]]

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has.

        ASCII letters are lower-cased first, as the tokenizer does itself. It looks for special tokens
        before that, so texts that hold one in any letter case stay as they are.
        """
        low = lower = pc.ascii_lower(texts)
        for s in self.special:
            low = pc.if_else(pc.match_substring(lower, s), texts, low)
        split = pc.ascii_split_whitespace(low)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        made = list(map(self.get, words))
        self.learn([w for w, ids in zip(words, made) if ids is None])
        made = [self[w] if ids is None else ids for w, ids in zip(words, made)]
        ids = np.frombuffer(b"".join(made), self.kind)
        sizes = np.array(list(map(len, made)), np.int64) // ids.itemsize
        at = coded.indices.to_numpy()
        # Each word's ids are copied from where they lie in ``ids`` to its place in the texts.
        length = sizes[at]
        ends = np.concatenate([[0], np.cumsum(length)])
        found = np.repeat((np.cumsum(sizes) - sizes)[at] - ends[:-1], length)
        found += np.arange(len(found))
        cuts = split.offsets.to_numpy()
        return ids[found], np.diff(ends[cuts - cuts[0]])


@cache
def word_ids(path: str) -> WordIds:
    return WordIds(path)


@cache
def curve_tables() -> tuple[np.ndarray, np.ndarray]:
    """Digit and next state for each (state, corner) of the Hilbert curve in DIMS dimensions.

    A state is the corner where a cell's path enters and the axis along which it
    leaves. Corners are visited in Gray code order, turned to fit the state.
    """
    n, full = DIMS, (1 << DIMS) - 1
    gray = lambda i: i ^ i >> 1
    left = lambda x, k: (x << k % n | x >> (n - k % n)) & full
    ones = lambda i: (~i & i + 1).bit_length() - 1
    enter = lambda w: gray(2 * ((w - 1) // 2)) if w else 0
    axis = lambda w: 0 if not w else ones(w - 1 if w % 2 == 0 else w) % n
    rank = {gray(i): i for i in range(1 << n)}
    digit, state = (np.zeros((n << n, 1 << n), np.int64) for _ in range(2))
    for entry in range(1 << n):
        for along in range(n):
            for corner in range(1 << n):
                w = rank[left(corner ^ entry, n - (along + 1) % n)]
                digit[entry * n + along, corner] = w
                state[entry * n + along, corner] = (entry ^ left(enter(w), along + 1)) * n + (along + axis(w) + 1) % n
    return digit, state


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of rows of DIMS coordinates below ``2 ** bits``."""
    digit, after = curve_tables()
    state, key = np.zeros(len(cells), np.int64), np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        corner = ((cells >> bit & 1) << np.arange(DIMS)).sum(axis=1)
        key = key << DIMS | digit[state, corner]
        state = after[state, corner]
    return key


@cache
def projection() -> np.ndarray:
    return np.random.default_rng(11).choice([-1.0, 1.0], (BUCKETS, DIMS))


def place(vectors: np.ndarray) -> np.ndarray:
    """Curve positions of hashed word counts (one row per document)."""
    spread = np.log1p(vectors)
    spread /= np.maximum(np.linalg.norm(spread, axis=1, keepdims=True), 1e-9)
    cells = (spread @ projection() + 4) * (1 << BITS) / 8
    return hilbert_key(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64))


def _encoded(path: str, end_id: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(path)
        for batch in batches:
            batch = batch.set_column(1, "text", pc.fill_null(batch["text"], ""))
            for part in by_bytes(batch, TEXT_BYTES):
                ids, sizes = known.of(part["text"])
                rows = np.repeat(np.arange(len(sizes)) * BUCKETS, sizes)
                rows += (ids.astype(np.uint32) * np.uint32(2654435769)) >> np.uint32(24)
                vectors = np.bincount(rows, minlength=len(sizes) * BUCKETS).reshape(-1, BUCKETS)
                made = np.insert(ids, np.cumsum(sizes), end_id)
                size = (sizes + 1) * made.itemsize
                ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(made)])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(place(vectors)), pa.array(size), packed],
                                                 ["doc_id", "curve", "size", "ids"])
    return of


PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _packed(limit: int, kind: str, with_ids: bool):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        word_ids.cache_clear()  # this worker may have encoded words before
        sequence, used = TaskContext.get().partitionId() << 32, 0
        held: list[tuple] = []  # pieces of the open sequence

        def rows(pieces):
            cols = list(zip(*pieces)) or [()] * 8
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            arrays = [pa.array(cols[0], ids_type), *[pa.array(c, pa.int64()) for c in cols[1:7]]]
            if with_ids:
                arrays.append(pa.array([x.astype(np.int32) for x in cols[7]], pa.list_(pa.int32())))
            return pa.RecordBatch.from_arrays(arrays, names + ["ids"] * with_ids)

        ids_type = None
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            ids_type = batch.schema.field("doc_id").type
            full: list[tuple] = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                ids = np.frombuffer(ids.as_buffer(), kind)
                total, at = len(ids), 0
                while at < total:
                    n = min(limit - used, total - at)
                    part = ids[at:at + n]
                    held.append((doc_id, at, n, checksum(part), total, sequence, used, part))
                    at, used = at + n, used + n
                    if used == limit:
                        full += held
                        held, used, sequence = [], 0, sequence + 1
            yield rows(full)
        # What is left is cut into sequences that are powers of two long.
        last, room, offset = [], 0, 0
        for doc_id, at, n, _, total, _, _, part in held:
            done = 0
            while done < n:
                if not room:
                    room, offset, sequence = 1 << (used.bit_length() - 1), 0, sequence + 1
                    used -= room
                m = min(room, n - done)
                cut = part[done:done + m]
                last.append((doc_id, at + done, m, checksum(cut), total, sequence, offset, cut))
                done, room, offset = done + m, room - m, offset + m
        if last:
            yield rows(last)
        pa.default_memory_pool().release_unused()  # the worker may stay idle beside other steps
    return of


def pack(docs: DataFrame, tokenizer_path: str, *, limit: int = 2048, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Pieces of documents in sequences of at most ``limit`` tokens: one row per piece.

    doc_id, start (its document's tokens before it), length, ids_crc32 (of its
    ids as little-endian unsigned 32-bit numbers), doc_tokens, sequence_id,
    offset (in the sequence), and the ids themselves. Each document's tokens end
    with ``end_id``, which is all that a null or empty text has. Rows that
    repeat are packed as often as they occur; null ids pass through. An empty
    table gives no rows. Only ``doc_id`` and ``text`` are read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    encoded = saved(docs.select("doc_id", "text").mapInArrow(
        _encoded(tokenizer_path, end_id), f"doc_id {id_type}, curve long, size long, ids binary"), "encoded")
    ranges = max((encoded.agg(F.sum("size")).first()[0] or 0) // RANGE_BYTES, docs.sparkSession.sparkContext.defaultParallelism)
    near = encoded.repartitionByRange(ranges, "curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    schema = f"doc_id {id_type}, {PIECE}" + ", ids array<int>" * with_ids
    return near.select("doc_id", "ids").mapInArrow(_packed(limit, id_kind(tokenizer_path), with_ids), schema)
