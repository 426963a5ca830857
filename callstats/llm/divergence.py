"""How far the words of sources lie apart, by a frequent-pattern tree of term rows.

Each term of a language is a row of the sources that use it, with how likely it is
there. Most terms are missing from most sources, so the distance of two sources
starts from what it were if both missed every term, and is corrected for the terms
that occur: once for each source on its own, and once for both together.

The corrections for both come from a tree that all rows are inserted in, sources in
one order, with the number of rows on every node. Rows that begin alike share a path,
so a node and one of its ancestors are corrected once, times the node's rows. The
rows arrive sorted, so a task holds no more of the tree than the current path.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callstats.llm.common import by_bytes, saved

UPPER = bytes(range(65, 91))
#: Letters A-Z become small ones, every other ASCII character that is no letter a space.
TO_TERMS = bytes(c + 32 if c in UPPER else c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
#: Bytes of texts whose terms are counted together.
CHUNK = 1 << 24
#: Pairs of sources that a task corrects before it passes them on.
HELD = 200_000
#: Parts of a language's sources that are paired in tasks of their own.
PARTS = 16
SCALE = 1_000_000_000
SMOOTHING = 5


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, per language and source."""
    for batch in batches:
        for part in by_bytes(batch, CHUNK):
            terms = [t.translate(TO_TERMS).split() for t in part["text"].to_pylist()]
            groups: defaultdict[tuple, int] = defaultdict(count().__next__)
            group = np.array([groups[g] for g in zip(part["lang"].to_pylist(), part["source"].to_pylist())])
            numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
            term = np.fromiter(map(numbers.__getitem__, chain.from_iterable(terms)), np.int64)
            width = max(len(numbers), 1)
            # First one entry for each document and term, then one for each group and term.
            entry, n = np.unique(np.repeat(np.arange(len(terms)), list(map(len, terms))) * width + term, return_counts=True)
            entry, place = np.unique(group[entry // width] * width + entry % width, return_inverse=True)
            total = np.zeros(len(entry), np.int64)
            np.add.at(total, place, n)
            names = [pa.array([g[k] for g in groups], pa.string()).take(pa.array(entry // width)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*names, pa.array(list(numbers), pa.binary()).take(pa.array(entry % width)), pa.array(total),
                 pa.array(np.bincount(place, minlength=len(entry)))], ["lang", "source", "term", "n", "docs"])


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) of every term; null language, source and text are read as empty."""
    empty = F.lit("")
    rows = docs.select(*[F.coalesce(docs[c], empty).alias(c) for c in ("lang", "source")],
                       F.coalesce(docs["text"], empty).cast("binary").alias("text"))
    found = rows.mapInArrow(_counted, "lang string, source string, term binary, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column | str, total: Column | str, terms: Column | str) -> Column:
    """One more than the smoothed share of ``n`` in ``total``, in whole billionths (decimals keep it exact)."""
    n, total, terms = (F.col(c) if isinstance(c, str) else c for c in (n, total, terms))
    above = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = (total + SMOOTHING * terms).cast("decimal(20,0)")
    return F.when(terms > 0, 1 + F.call_function("div", above, below)).otherwise(0)


def _corrected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for two sources with a common term, from term rows in sorted order.

    ``path`` holds the open nodes of the tree: (source, p, p of a missing term)
    and the rows below. A node is closed when a row leaves it.
    """
    path: list[list] = []
    found: defaultdict[tuple, int] = defaultdict(int)
    lang = None

    def leave(depth: int) -> None:
        while len(path) > depth:
            (source, p, none), rows = path.pop()
            for (other, q, missing), _ in path:
                change = abs(p - q) - abs(p - missing) - abs(none - q) + abs(none - missing)
                if change:
                    found[lang, other, source] += rows * change

    def close() -> pa.RecordBatch:
        cols = list(zip(*[(*k, v) for k, v in found.items()])) or [()] * 4
        types = [pa.string(), pa.string(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types)], ["lang", "source", "other", "both"])

    for batch in batches:
        for of, row, rows in zip(*(batch[c].to_pylist() for c in ("lang", "row", "rows"))):
            nodes = [(n["source"], n["p"], n["none"]) for n in row]
            shared = 0
            if of == lang:
                while shared < min(len(path), len(nodes)) and path[shared][0] == nodes[shared]:
                    shared += 1
            leave(shared)
            lang = of
            path += [[node, 0] for node in nodes[shared:]]
            for node in path:
                node[1] += rows
        if len(found) > HELD:
            yield close()
            found.clear()
    leave(0)
    yield close()


def source_divergence(docs: DataFrame, *, min_docs: int = 30, top: int = 50) -> DataFrame:
    """lang, source, part, item, value, rank: how each source differs within its language.

    A language keeps the terms of at least ``min_docs`` of its documents. Their
    smoothed shares, in billionths, are compared by absolute difference:

    - part ``pair``: every other source of the language, by the sum over all terms;
    - part ``term``: the ``top`` terms that the source uses more than its language does.

    Ranks go by value from the greatest, then by item. Null languages, sources
    and texts are read as empty. A source without any kept term is compared like
    others; in a language that keeps none, all distances are 0. Repeated rows
    count as often as they occur. Only ``text``, ``lang`` and ``source`` are read.
    """
    counts = saved(count_terms(docs), "terms")
    kept = saved(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                 .filter(F.col("docs") >= min_docs).drop("docs"), "kept")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    used = saved(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "used")
    zero = F.lit(0).cast("long")
    every = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = every.join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(
        langs, "lang", "left").select("lang", "source", *[F.coalesce(c, zero).alias(c) for c in ("total", "terms", "lang_total")])
    groups = saved(groups.withColumn("none", share(zero, "total", "terms")), "groups")
    shares = saved(used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "none", share("n", "total", "terms").alias("p"),
        share("lang_n", "lang_total", "terms").alias("q")), "shares")
    return _pairs(groups, shares).unionByName(_terms(shares, top))


def _terms(shares: DataFrame, top: int) -> DataFrame:
    """The terms that each source uses most beyond its language."""
    found = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"),
                                          F.col("term").cast("string").alias("item"), F.expr("p - q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The distance of each source from every other one of its language."""
    node = F.struct("source", "p", "none")
    rows = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(node)).alias("row"))
    rows = saved(rows.groupBy("lang", "row").agg(F.count("*").alias("rows")), "rows")
    both = rows.repartitionByRange("lang", "row").sortWithinPartitions("lang", "row").mapInArrow(
        _corrected, "lang string, source string, other string, both long")
    both = saved(both.groupBy("lang", "source", "other").agg(F.sum("both").alias("both")), "both")
    alone = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("rows")).groupBy("lang", "source").agg(
        F.collect_list(F.struct("p", "rows")).alias("found"))
    sides = saved(groups.join(alone, ["lang", "source"], "left"), "sides")
    # A language's sources are dealt over tasks, each of which meets all of its other sources.
    one = sides.withColumn("deal", F.pmod(F.xxhash64("source"), F.lit(PARTS)))
    two = sides.withColumn("deal", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long")))).select(
        "lang", "deal", *[F.col(c).alias(f"other_{c}") for c in ("source", "none", "found")])
    base = F.abs(F.col("none") - F.col("other_none"))

    def change(found: str, missing: str) -> Column:
        return F.expr(f"aggregate(coalesce({found}, array()), 0L, (sum, x) -> "
                      f"sum + x.rows * (abs(x.p - {missing}) - abs(none - other_none)))")

    pairs = one.join(two, ["lang", "deal"]).filter("source < other_source").select(
        "lang", "source", F.col("other_source").alias("other"),
        (F.col("terms") * base + change("found", "other_none") + change("other_found", "none")).alias("value"))
    pairs = pairs.join(both, ["lang", "source", "other"], "left").select(
        "lang", "source", "other", (F.col("value") + F.coalesce("both", F.lit(0))).alias("value"))
    found = pairs.unionByName(pairs.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "other")
    return found.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value",
                        F.row_number().over(order).alias("rank"))
