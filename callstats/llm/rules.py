"""Quality rules learned as an ordered decision list of threshold conjunctions.

Counts of each text are computed by built-in functions. Labelled documents are
summed into a table of binned counts. From it, sequential covering grows one rule
at a time: conditions ``count >= t`` or ``count < t`` are added while they
raise the information gained about low quality, then taken away again while
that helps on rows kept aside. The rules come out as one ``CASE WHEN``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callstats.llm.common import SPACES, text_of

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the rules may test, as SQL over the counts.
MEASURES = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_share": "n_repeat_words / n_words",
    "distinct_share": "n_distinct_words / n_words",
    "capital_share": "n_capitals / word_chars",
    "marks_per_word": "n_marks / n_words",
}
#: Shares of the labelled rows below each candidate threshold.
SHARES = (0.01, 0.02, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.98, 0.99)


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct column ``doc`` beside the counts of each text.

    n_words, word_chars (code points in words), n_symbols, n_lines and
    n_dup_lines (lines with a word; those equal to an earlier one),
    n_repeat_words (words in five-word windows that occur twice or more),
    n_distinct_words, n_capitals and n_marks (``!`` and ``?``). A null text has
    no words: all are 0.
    """
    window = lambda words: F.transform(words, lambda w, i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    df = docs.select(F.struct(*docs.columns).alias("doc"), text_of(docs).alias("text"))
    df = df.withColumn("words", F.array_remove(F.split("text", SPACES), ""))
    df = df.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    df = df.withColumn("windows", window(F.col("words")))
    # Most texts repeat no window; only the others sort theirs to find which.
    pairs = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("pairs", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), pairs))
    same = lambda x, i: ((x["h"] == F.get("pairs", i - 1)["h"]) | (x["h"] == F.get("pairs", i + 1)["h"]))
    starts = F.filter("pairs", lambda x, i: F.coalesce(same(x, i), x["h"] == F.get("pairs", i - 1)["h"],
                                                       x["h"] == F.get("pairs", i + 1)["h"], F.lit(False)))
    covered = F.flatten(F.transform(starts, lambda x: F.sequence(x["i"], x["i"] + WINDOW - 1)))
    long = lambda c: c.cast("long")
    counts = F.struct(
        long(F.size("words")).alias("n_words"),
        long(F.length(F.array_join("words", ""))).alias("word_chars"),
        long(F.regexp_count("text", F.lit(SYMBOLS))).alias("n_symbols"),
        long(F.size("lines")).alias("n_lines"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.col("pairs").isNull(), F.lit(0).cast("long")).otherwise(
            long(F.size(F.array_distinct(covered)))).alias("n_repeat_words"),
        long(F.size(F.array_distinct("words"))).alias("n_distinct_words"),
        long(F.regexp_count("text", F.lit(r"\p{Lu}"))).alias("n_capitals"),
        long(F.regexp_count("text", F.lit("[!?]"))).alias("n_marks"))
    # As a generator's output, the counts are not computed again inside filters on them.
    return df.select("doc", F.inline(F.array(counts)))


@dataclass(frozen=True)
class Condition:
    measure: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(f"try_divide({MEASURES[self.measure].replace('/', ',')})")
        return value >= self.threshold if self.at_least else value < self.threshold


def _fits(bins: tuple, rule: list[tuple]) -> bool:
    return all(bins[m] > k if up else bins[m] <= k for m, up, k in rule)


def _weigh(rows: list[tuple], rule: list[tuple]) -> tuple[int, int]:
    """Low-quality and other rows that ``rule`` covers."""
    found = [(bad, n) for bins, bad, n in rows if _fits(bins, rule)]
    return sum(n for bad, n in found if bad), sum(n for bad, n in found if not bad)


def _grow(rows: list[tuple], most: int) -> list[tuple]:
    rule: list[tuple] = []
    while len(rule) < most:
        bad, good = _weigh(rows, rule)
        if not bad or not good:
            break
        rows = [r for r in rows if _fits(r[0], rule)]
        cells: dict[tuple, list[int]] = {}
        for bins, is_bad, n in rows:
            for m, b in enumerate(bins):
                cells.setdefault((m, b), [0, 0])[not is_bad] += n
        best, base = (0.0, None), math.log2(bad / (bad + good))
        for m in range(len(MEASURES)):
            low = [0, 0]
            for k in range(max(b for mm, b in cells if mm == m)):
                low = [x + y for x, y in zip(low, cells.get((m, k), [0, 0]))]
                for up, (p, n) in ((False, low), (True, [bad - low[0], good - low[1]])):
                    if p and (gain := p * (math.log2(p / (p + n)) - base)) > best[0]:
                        best = gain, (m, up, k)
        if best[1] is None:
            break
        rule.append(best[1])
    return rule


def _prune(rows: list[tuple], rule: list[tuple]) -> list[tuple]:
    def worth(r):
        bad, good = _weigh(rows, r)
        return (bad - good) / (bad + good) if bad + good else -1.0
    while len(rule) > 1:
        shorter = max(([c for c in rule if c is not x] for x in rule), key=worth)
        if worth(shorter) < worth(rule):
            break
        rule = shorter
    return rule


def learn_rules(docs: DataFrame, labels: DataFrame, passes: Column, *, max_labels: int = 20_000,
                max_rules: int = 12, max_conditions: int = 3, precision: float = 0.95) -> list[list[Condition]]:
    """Rules for low quality from ``labels`` (doc_id, quality 0 or 1), the most telling first.

    Learned from at most ``max_labels`` labelled documents, picked by a hash of
    their id, that pass the fixed rule ``passes``. A rule is kept if at least
    ``precision`` of what it covers is labelled low and it covers at least
    three such rows. Null labels and ids teach nothing; without labels there
    are no rules.
    """
    picked = (labels.filter("doc_id is not null and quality is not null")
              .select(F.col("doc_id").alias("id"), "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(max_labels))
    # At most max_labels rows of two numbers.
    taught = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("id"))
    counts = with_counts(taught).filter(passes & (F.col("n_words") > 0))
    measures = counts.select(
        (F.col("doc.quality") == 0).alias("bad"), (F.pmod(F.xxhash64("doc.doc_id", F.lit(1)), F.lit(3)) == 0).alias("aside"),
        *[F.expr(f"coalesce(try_divide({sql.replace('/', ',')}), 0D)").alias(m) for m, sql in MEASURES.items()]).cache()
    quantiles = lambda m, only: F.percentile_approx(F.when(only, F.col(m)), list(SHARES), 10_000)
    cuts = measures.agg(*[F.array_sort(F.array_distinct(F.concat(
        F.coalesce(quantiles(m, F.lit(True)), F.array()), F.coalesce(quantiles(m, F.col("bad")), F.array())))).alias(m)
        for m in MEASURES]).first()
    bins = [sum((F.col(m) >= t).cast("int") for t in cuts[m]) if cuts[m] else F.lit(0) for m in MEASURES]
    table = measures.groupBy("aside", "bad", *[b.alias(m) for b, m in zip(bins, MEASURES)]).count().collect()
    measures.unpersist()
    rows = {x: [(tuple(r[m] for m in MEASURES), r["bad"], r["count"]) for r in table if r["aside"] == x]
            for x in (False, True)}
    rules = []
    while len(rules) < max_rules and rows[False]:
        rule = _grow(rows[False], max_conditions)
        rule = _prune(rows[True], rule) if rule else []
        bad, good = (x + y for x, y in zip(_weigh(rows[False], rule), _weigh(rows[True], rule)))
        if not rule or bad < 3 or bad < precision * (bad + good):
            break
        rules.append(rule)
        rows = {k: [r for r in v if not _fits(r[0], rule)] for k, v in rows.items()}
    names = list(MEASURES)
    return [[Condition(names[m], up, cuts[names[m]][k]) for m, up, k in rule] for rule in rules]


def broken_rule(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that a document meets, from 1; 0 if none."""
    found = F.when(F.lit(False), 0)
    for i, rule in enumerate(rules, 1):
        met = rule[0].column()
        for condition in rule[1:]:
            met &= condition.column()
        found = found.when(met, i)
    return found.otherwise(0)


#: Too short to judge, or more than a fifth of the words in repeated windows.
BASE_FAILED = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"


def judge_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``doc`` (the whole row of ``docs``), its counts, base_failed, rule and kept.

    One row per row of ``docs``. A document is kept if neither the fixed rule
    nor a learned one rejects it; ``rule`` is the learned one's number, or 0.
    Null and empty texts fail the fixed rule.
    """
    failed = F.expr(BASE_FAILED)
    rules = learn_rules(docs, labels, ~failed, **options)
    return (with_counts(docs).withColumn("base_failed", failed).withColumn("rule", broken_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))
