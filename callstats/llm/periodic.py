"""Find stretches of words that repeat with a period, through a run-length grammar.

The grammar is built by recompression. One step gives each block of one repeated
symbol a name of its own; the next deals the symbols into left and right ones and
names each pair of a left and a right one. Both depend on nothing but the symbols
themselves, so equal stretches are parsed alike except at their ends. How far the
words from two positions agree then follows from a few comparisons per level: up
while both positions start a symbol, down again from the first that differ.

A run of period q holds two words q apart at one of few places: those on a grid
whose step shrinks with the period. The places over all periods sum to a harmonic
series, and the grammar extends each pair of equal words to the exact run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstats.llm.common import by_bytes, name_of, text_of

#: Bytes of texts whose words share one grammar, and pairs of positions extended together.
CHUNK = 1 << 22
PAIRS = 1 << 18


class Level(NamedTuple):
    """Symbols, where each starts in the level below (and the end), and whether they stand for blocks."""

    symbols: np.ndarray
    starts: np.ndarray
    blocks: bool


def grammar(words: np.ndarray) -> list[Level]:
    """Levels from ``words`` (uint64) up to a single symbol."""
    symbols = name_of(words, np.uint64(0))
    levels = [Level(symbols, np.arange(len(words) + 1), False)]
    for salt in count(1):
        if len(symbols) == 1:
            return levels
        start = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        if len(start) < len(symbols):
            starts = np.append(start, len(symbols))
            length = np.diff(starts).astype(np.uint64)
            symbols = np.where(length > 1, name_of(symbols[start], length), symbols[start])
            levels.append(Level(symbols, starts, True))
        right = name_of(symbols, np.uint64(salt)) >> np.uint64(63) == 1
        second = np.append(False, right[1:] & ~right[:-1])
        if second.any():
            start = np.flatnonzero(~second)
            starts = np.append(start, len(symbols))
            paired = np.diff(starts) == 2
            made = symbols[start]
            made[paired] = name_of(made[paired], symbols[start[paired] + 1])
            symbols = made
            levels.append(Level(symbols, starts, False))


def mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar read from the end."""
    return [Level(level.symbols[::-1], level.starts[-1] - level.starts[::-1], level.blocks) for level in levels]


def common_extension(levels: list[Level], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words agree from ``left`` and ``right`` on.

    The two positions differ in each row, and some word that occurs only once
    stands at or after the greater one.
    """
    x, y = left.copy(), right.copy()
    top = np.zeros(len(left), np.int64)
    live = np.arange(len(left))
    for k, (level, above) in enumerate(zip(levels, levels[1:])):
        if not len(live):
            break
        a, b = x[live], y[live]
        up_a = np.searchsorted(above.starts, a, side="right") - 1
        up_b = np.searchsorted(above.starts, b, side="right") - 1
        aligned = (above.starts[up_a] == a) & (above.starts[up_b] == b)
        same = level.symbols[a] == level.symbols[b]
        rest_a, rest_b = above.starts[up_a + 1] - a, above.starts[up_b + 1] - b
        step = np.where(aligned | ~same, 0, np.minimum(rest_a, rest_b) if above.blocks else 1)
        goes_on = aligned | same & ((rest_a == rest_b) | (not above.blocks))
        x[live] = np.where(goes_on, up_a + (step > 0), a + step)
        y[live] = np.where(goes_on, up_b + (step > 0), b + step)
        top[live] = k + goes_on
        live = live[goes_on]
    for k in range(top.max(initial=0), 0, -1):
        rows = np.flatnonzero(top >= k)
        level, below = levels[k], levels[k - 1]
        a, b = level.starts[x[rows]], level.starts[y[rows]]
        step = 1
        if level.blocks:
            step = np.minimum(level.starts[x[rows] + 1] - a, level.starts[y[rows] + 1] - b)
        step = np.where(below.symbols[a] == below.symbols[b], step, 0)
        x[rows], y[rows] = a + step, b + step
    return x - left


def runs_of(texts: list[np.ndarray], min_length: int, min_periods: int) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of the runs of each array of word numbers, by start and period."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not len(sizes) or sizes[0] < max(min_length, min_periods):
        return found
    order, sizes = order[:int((sizes >= min_length).sum())], sizes[sizes >= min_length]
    # A word that occurs nowhere else stands before, between and after the texts.
    first_mark = 1 + max(int(texts[i].max()) for i in order)
    parts = [np.array([first_mark], np.uint64)]
    for mark, i in enumerate(order, first_mark + 1):
        parts += [texts[i], np.array([mark], np.uint64)]
    words = np.concatenate(parts)
    ends = np.cumsum(sizes + 1)
    ahead = grammar(words)
    back = mirrored(ahead)
    runs = []

    def extend(places: list[np.ndarray], periods: list[int]) -> None:
        at = np.concatenate(places)
        period = np.repeat(periods, [len(p) for p in places])
        before = common_extension(back, len(words) - at, len(words) - at - period)
        length = before + common_extension(ahead, at, at + period) + period
        long = length >= np.maximum(min_length, min_periods * period)
        runs.append(np.unique(np.stack(((at - before)[long], length[long], period[long])), axis=1))

    places, periods, held = [], [], 0
    for period in range(1, int(sizes[0]) // min_periods + 1):
        shortest = max(min_length, min_periods * period)
        end = int(ends[np.searchsorted(-sizes, -shortest, side="right") - 1]) + 1
        step = shortest - period
        at = np.flatnonzero(words[:end - period:step] == words[period:end:step]) * step
        if len(at):
            places.append(at)
            periods.append(period)
            held += len(at)
        if held > PAIRS:
            extend(places, periods)
            places, periods, held = [], [], 0
    if places:
        extend(places, periods)
    if not runs:
        return found
    start, length, period = np.concatenate(runs, axis=1)
    # The same stretch also has the multiples of its period.
    rank = np.lexsort((period, length, start))
    start, length, period = start[rank], length[rank], period[rank]
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    owner = np.searchsorted(ends, start, side="right")
    offset = start - np.append(1, ends + 1)[owner]
    for i, a, n, q in zip(owner[new].tolist(), offset[new].tolist(), length[new].tolist(), period[new].tolist()):
        found[order[i]].append((a, n, q))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in found]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """``words`` joined by spaces, less those that lie in a run after its first period."""
    dropped = bytearray(len(words))
    for start, length, period in runs:
        dropped[start + period:start + length] = b"\1" * (length - period)
    return b" ".join([w for w, gone in zip(words, dropped) if not gone] if runs else words)


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _found(min_length: int, min_periods: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, CHUNK):
                texts = [t.split() for t in part["text"].to_pylist()]
                numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
                coded = [np.fromiter(map(numbers.__getitem__, t), np.uint64, len(t)) for t in texts]
                runs = runs_of(coded, min_length, min_periods)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(t) for t in texts], pa.int64()),
                     pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], pa.list_(RUN)),
                     pa.array([without_repeats(t, r) for t, r in zip(texts, runs)], pa.binary())],
                    ["doc_id", "n_words", "runs", "text"])
    return of


def periodic_runs(docs: DataFrame, *, min_length: int = 24, min_periods: int = 3) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, runs, text.

    ``runs`` lists (start, length, period) of every stretch of words in which
    words a period apart are equal, which no neighbouring word extends, and which
    has at least ``min_length`` words and ``min_periods`` periods (2 or more).
    The period is the smallest one. ``text`` keeps the first period of each run
    and all words outside, joined by single spaces. Null, empty and blank texts
    have no words and no runs. Rows are independent: repeated rows are answered
    twice, no rows are moved between tasks, and only ``doc_id`` and ``text`` are
    read.
    """
    if min_periods < 2 or min_length < 1:
        raise ValueError("min_periods must be 2 or more and min_length 1 or more")
    text = text_of(docs).cast("binary")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", text.alias("text")).mapInArrow(
        _found(min_length, min_periods),
        f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, text binary")
    return found.withColumn("text", F.col("text").cast("string"))


def summarise_runs(found: DataFrame) -> DataFrame:
    """Per row of ``periodic_runs``: the number of runs, the one with most periods, and digests.

    Of runs with equally many periods the first counts, then the one with the
    smallest period. runs_sha256 digests the runs as lines of start,length,period
    and collapsed_sha256 the text that is left.
    """
    most = F.expr("aggregate(runs, runs[0], (best, run) -> "
                  "if(run.length * best.period > best.length * run.period, run, best))")
    most = F.when(F.size("runs") > 0, most)
    lines = F.expr("array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
