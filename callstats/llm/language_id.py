"""Identify languages by cross-parsing: in which language does a text fall into fewest phrases?

Labelled text of each language is turned into a suffix automaton, which follows
any string that occurs in it. A text is parsed from left to right into the
longest phrases that occur there. Text of the same language shares longer
strings, so it needs fewer phrases per character.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Characters of a text parsed in one go; the next ones start a new phrase.
SEGMENT = 512


class Automaton(NamedTuple):
    """Moves of all states, laid over each other in one array so that none share a cell.

    The move of a state by a code is at ``offset[state] + code``, if the upper half
    of that cell is the state; the lower half is the next state. ``start`` has the
    moves of state 0, the start, by code; there 0 means no move.
    """
    offset: np.ndarray
    cells: np.ndarray
    start: np.ndarray

    def step(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Next states; 0 where no such string occurs."""
        cell = self.cells[self.offset[state] + code]
        return np.where(cell >> 32 == state, cell & 0xFFFFFFFF, 0)


def overlaid(after: list[dict[int, int]], width: int) -> Automaton:
    """States with the most moves are laid first, each at the first place that fits."""
    offset, taken = np.zeros(len(after), np.int64), bytearray(width)
    at, moves = 0, 0
    for state in sorted(range(len(after)), key=lambda s: -len(after[s])):
        codes = sorted(after[state])
        if not codes:
            break
        if len(codes) != moves:
            at, moves = 0, len(codes)
        at = max(at, codes[0])
        while True:
            at = taken.find(0, at)
            if at < 0 or at + width >= len(taken):
                taken.extend(bytes(len(taken) + width))
                continue
            first = at - codes[0]
            if not any(taken[first + c] for c in codes):
                break
            at += 1
        offset[state] = first
        for c in codes:
            taken[first + c] = 1
    cells = np.full(int(offset.max()) + width, -1, np.int64)
    for state, first in enumerate(offset.tolist()):
        for c, to in after[state].items():
            cells[first + c] = state << 32 | to
    start = np.zeros(width, np.int64)
    start[list(after[0])] = list(after[0].values())
    return Automaton(offset, cells, start)


def suffix_automaton(codes: list[int], width: int) -> Automaton:
    """The automaton of all strings that occur in ``codes``, which are below ``width``."""
    after, link, longest = [{}], [-1], [0]
    last = 0
    for c in codes:
        new = len(after)
        after.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        at = last
        while at >= 0 and c not in after[at]:
            after[at][c] = new
            at = link[at]
        if at >= 0:
            found = after[at][c]
            if longest[found] == longest[at] + 1:
                link[new] = found
            else:
                copy = len(after)
                after.append(dict(after[found]))
                link.append(link[found])
                longest.append(longest[at] + 1)
                while at >= 0 and after[at].get(c) == found:
                    after[at][c] = copy
                    at = link[at]
                link[found] = link[new] = copy
        last = new
    return overlaid(after, width)


#: Code point of the space, and the number under which all characters beyond the basic plane's first part go.
SPACE, OTHER = 32, 0xD800
LETTERS = np.array([chr(i).isalpha() for i in range(OTHER)])


def prepared(text: str) -> np.ndarray:
    """Code points of the lower-cased text, with each run of anything but letters as one space."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    letter = LETTERS[np.minimum(points, OTHER - 1)]
    far = np.flatnonzero(points >= OTHER)
    letter[far] = [chr(p).isalpha() for p in points[far].tolist()]
    plain = np.where(letter, points, SPACE)
    return plain[(plain != SPACE) | (np.append(0, plain[:-1]) != SPACE)]


def alphabet_of(texts: list[np.ndarray]) -> np.ndarray:
    """Code of each code point: from 1 for those that occur in ``texts``, 0 for others."""
    found = np.unique(np.concatenate([*texts, np.zeros(0, np.uint32)]))
    codes = np.zeros(sys.maxunicode + 1, np.int64)
    codes[found] = np.arange(1, len(found) + 1)
    return codes


def count_phrases(codes: np.ndarray, doc: np.ndarray, docs: int, table: Automaton) -> np.ndarray:
    """Phrases of each document over rows of SEGMENT codes; -1 pads the last row of a document."""
    state = np.zeros(len(codes), np.int64)
    phrases = np.ones(len(codes), np.int64)
    for col in codes.T:
        code = np.maximum(col, 0)
        to = table.step(state, code)
        broken = (to == 0) & (col >= 0)
        phrases += broken
        state = np.where(broken, table.start[code], to)
        state = np.where(col >= 0, state, 0)
    return np.bincount(doc, phrases, docs)


@cache
def automata(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list[str], list[Automaton]]:
    """Alphabet, names and suffix automata of (language, text); built once per worker."""
    texts = [prepared(text) for _, text in samples]
    codes = alphabet_of(texts)
    tables = [suffix_automaton(codes[t].tolist(), int(codes.max()) + 1) for t in texts]
    return codes, [name for name, _ in samples], tables


def _predicted(samples: tuple[tuple[str, str], ...]):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet, names, tables = automata(samples)
        weights = [np.log2(len(text) + 1) for _, text in samples]
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [prepared(t.as_py() or "") for t in part["text"]]
                known = np.array([bool(names) and bool((t != SPACE).any()) for t in texts])
                sizes = np.array([len(t) for t in texts])
                rows = -(-sizes // SEGMENT)
                starts = np.concatenate(([0], np.cumsum(rows)))
                codes = np.full((starts[-1], SEGMENT), -1, np.int64)
                for t, a, b in zip(texts, starts, starts[1:]):
                    codes[a:b].ravel()[:len(t)] = alphabet[t]
                doc = np.repeat(np.arange(len(texts)), rows)
                # A phrase is named by its place in the sample, which takes fewer bits in a short one.
                phrases = np.array([bits * count_phrases(codes, doc, len(texts), table) for bits, table in zip(weights, tables)]
                                   or [np.zeros(len(texts))])
                rank = np.sort(phrases, axis=0)
                score = 1 - rank[0] / np.maximum(rank[1], 1) if len(names) > 1 else np.ones(len(texts))
                best = phrases.argmin(axis=0)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([names[b] if k else "und" for b, k in zip(best, known)], pa.string()),
                    pa.array(np.where(known, score, 0.0))], ["doc_id", "lang_pred", "score"])
    return of


def language_samples(docs: DataFrame, *, max_chars: int = 60_000, max_docs: int = 200) -> tuple[tuple[str, str], ...]:
    """(language, text) for each value of ``lang``, in order, from labelled rows.

    At most ``max_docs`` different texts per language, those with the least
    hashes, give ``max_chars / max_docs`` characters each, or more where they
    are fewer. Hashes are picked before any text is gathered, so neither a
    frequent language nor a text with many copies is ever collected whole.
    """
    taught = docs.select(F.col("lang").cast("string").alias("lang"), "text", F.xxhash64("text").alias("pick"))
    taught = taught.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    least = taught.select("lang", "pick").distinct().withColumn("n", first).filter(f"n <= {max_docs}")
    picked = taught.select("lang", "pick", F.substring("text", 1, max_chars).alias("text")).join(least, ["lang", "pick"])
    picked = picked.groupBy("lang", "n").agg(F.min("text").alias("text"))
    share = F.greatest(F.lit(max_chars // max_docs), F.floor(F.lit(max_chars) / F.max("n").over(Window.partitionBy("lang"))))
    rows = picked.select("lang", "n", "text", share.cast("int").alias("share")).select(
        "lang", "n", F.substring("text", F.lit(1), F.col("share")).alias("text")).collect()
    texts: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["n"])):
        texts.setdefault(r["lang"], []).append(r["text"])
    return tuple((lang, " ".join(parts)) for lang, parts in texts.items())


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred, score.

    lang_pred is the language of ``samples`` that needs the fewest phrases, each
    weighed by the logarithm of the sample's length, the first in order if
    several do; score is the share it saves against the next best. Texts without a letter, null and empty ones, and all texts
    where ``samples`` is empty are ``und`` with score 0. Only ``doc_id`` and
    ``text`` are read, whole, and no rows are moved between tasks.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _predicted(samples), f"doc_id {id_type}, lang_pred string, score double")
