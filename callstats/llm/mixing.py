"""Mix sources to target weights by pivotal dependent rounding.

Every source gets a target number of words, so each of its documents should be
taken ``target / size`` times, mostly not a whole number. The whole part is
taken outright. The fractions are rounded in pairs: words move from one
document's fraction to the other's, in a random direction that keeps both
expectations, until one of the two is 0 or 1. So the words taken stay at the
target while each document's chance stays as it was. Blocks of a source are
rounded side by side, each leaves at most one open fraction, and those are
combined in a tree until one per source is left.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callstats.llm.common import WORD, saved, text_key, text_of

WEIGHTS = (3, 1, 2)
UNIT = "source string, block long, doc_id {id}, text_key long, size long, repeats long, draw double, part double"


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_size, documents, target) from rows (source, size, repeats).

    Sources in code point order, null last, have ``weights``, repeating. They
    share ``share`` of all words by weight, none above ``most`` times its own
    size; what a full source can't take goes to the others by weight. Sorted by
    how soon they fill, full sources come first, so running sums settle it.
    """
    by_source = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("repeats")).alias("source_size"),
                                            F.count("*").alias("documents"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = by_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                          (turn % len(weights) + 1).cast("int")))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    cap = F.col("source_size") * most
    level = ((F.sum("source_size").over(everyone) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    filled = weighed.withColumn("level", level).withColumn("open", cap > F.col("level") * F.col("weight"))
    first_open = F.min(F.when(F.col("open"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everyone)
    return filled.select("source", "source_size", "documents",
                         F.least(cap, F.coalesce(first_open["level"] * F.col("weight"), cap)).alias("target"))


def round_pairs(units: pd.DataFrame) -> pd.DataFrame:
    """Round the fractions ``part`` of one group; at most one row keeps an open fraction.

    Large documents go first, so what stays open is small.
    """
    units = units.sort_values(["size", "repeats", "draw", "doc_id", "text_key"], ascending=False, ignore_index=True)
    words = (units["size"] * units["repeats"]).tolist()
    part, draws = units["part"].tolist(), units["draw"].tolist()
    held = None
    for i, p in enumerate(part):
        if not 0 < p < 1:
            continue
        if held is None:
            held = i
            continue
        up = min(words[held] * (1 - part[held]), words[i] * p)
        down = min(words[held] * part[held], words[i] * (1 - p))
        move = up if draws[i] * (up + down) < down else -down
        a, b = part[held] + move / words[held], p - move / words[i]
        part[held], part[i] = (0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x for x in (a, b))
        held = next((j for j in (held, i) if 0 < part[j] < 1), None)
    return units.assign(part=part)


def choose_copies(docs: DataFrame, *, weights=WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 7,
                  block_rows: int = 10_000, fan_in: int = 64) -> DataFrame:
    """How often the mix takes each document: doc_id, text_key, source, size, repeats, source_size, target, copies.

    ``size`` is the number of words; null texts have none and are taken 0 times,
    like all texts without words. Rows that repeat id, text and source are one
    row here, with their number in ``repeats``, and are taken alike. Null is a
    source of its own. The same rows and seed give the same choice.
    """
    size = F.regexp_count(text_of(docs), F.lit(WORD)).cast("long")
    sizes = saved(docs.select("doc_id", text_key(docs).alias("text_key"), F.col("source").cast("string").alias("source"), size.alias("size"))
                  .groupBy("doc_id", "text_key", "source", "size").agg(F.count("*").alias("repeats")), "sizes")
    targets = saved(source_targets(sizes, weights, share, most), "targets")
    largest = targets.agg(F.max("documents")).first()[0] or 0
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    named = targets.withColumnRenamed("source", "of")
    # Sources are few beside documents; the planner broadcasts them if their file is small.
    units = sizes.join(named, sizes["source"].eqNullSafe(named["of"])).withColumn("rate", F.when(F.col("size") > 0, rate).otherwise(0.0))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text_key", F.lit(seed)), 11) / F.lit(float(1 << 53))
    blocks = F.ceil(F.col("documents") / block_rows)
    open_parts = units.select(
        "source", F.pmod(F.xxhash64("text_key", "doc_id"), blocks).alias("block"), "doc_id", "text_key", "size", "repeats",
        draw.alias("draw"), (F.col("rate") - F.floor("rate")).alias("part")).filter("part > 0")
    schema = UNIT.format(id=docs.schema["doc_id"].dataType.simpleString())
    settled = []
    for _ in range(1 + math.ceil(math.log(max(1, largest / block_rows), fan_in))):
        done = saved(open_parts.groupBy("source", "block").applyInPandas(round_pairs, schema), "rounded")
        settled.append(done.filter("part in (0, 1)"))
        open_parts = done.filter("part not in (0, 1)").withColumn("block", F.floor(F.col("block") / fan_in))
    settled.append(open_parts.withColumn("part", (F.col("draw") < F.col("part")).cast("double")))
    extra = settled[0]
    for more in settled[1:]:
        extra = extra.unionByName(more)
    extra = extra.filter("part = 1").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.col("source").alias("from"))
    on = units["doc_id"].eqNullSafe(extra["id"]) & (units["text_key"] == extra["key"]) & units["source"].eqNullSafe(extra["from"])
    return units.join(extra, on, "left").select(
        "doc_id", "text_key", "source", "size", "repeats", "source_size", "target",
        (F.floor("rate") + F.col("key").isNotNull().cast("long")).alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed rows of ``docs``: each as often as chosen, with its columns as they were."""
    chosen = choose_copies(docs, **options).filter("copies > 0").select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.col("source").alias("__source"),
        F.col("copies").alias("__copies"))
    on = (docs["doc_id"].eqNullSafe(chosen["__id"]) & (text_key(docs) == chosen["__key"])
          & docs["source"].cast("string").eqNullSafe(chosen["__source"]))
    return (docs.join(chosen, on).withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), "__copies")))
            .select(*[docs[c] for c in docs.columns]))
