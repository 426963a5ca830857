"""Balanced shards by a k-d tree over document metadata.

Every document is a point: its size, source and language. A node of the tree is
split at the weighted median of its widest dimension, so both halves hold equal
bytes, until the leaves reach the target. Medians of all nodes of a level are
found together: sums of bytes over a fixed number of cells show which cell holds
a median, and that cell is divided again until it holds next to nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callstats.llm.common import saved, text_of

#: Bits of a point's position along a dimension: the value, then the text, then parts of one text.
VALUE_BITS, TEXT_BITS, PART_BITS = 20, 32, 10
CELL_BITS = 11
DIMENSIONS = ("by_size", "by_source", "by_lang")


def _medians(points: DataFrame, nodes: dict[int, int], rounding: float) -> dict[int, int]:
    """For each node and its dimension, the position up to which half of its bytes lie."""
    spark, width = points.sparkSession, VALUE_BITS + TEXT_BITS + PART_BITS
    found: dict[int, int] = {}
    open_cells = {node: (0, 0.0, 0, None) for node in nodes}  # first position, bytes before, bits fixed, half
    ordered = Window.partitionBy("of").orderBy("cell")
    while open_cells:
        frame = spark.createDataFrame([(n, nodes[n], lo, max(0, width - bits - CELL_BITS), width - bits, before, half)
                                       for n, (lo, before, bits, half) in open_cells.items()],
                                      "of long, dim int, lo long, shift int, span int, before double, half double")
        # One row per open node, and there are fewer nodes than shards.
        at = F.expr("positions[dim]")
        cells = (points.join(F.broadcast(frame), points["node"] == frame["of"]).withColumn("at", at)
                 .filter("shiftright(at, span) = shiftright(lo, span)")
                 .groupBy("of", "before", "half", F.expr("shiftright(at - lo, shift)").alias("cell")).agg(F.sum("bytes").alias("bytes")))
        node = Window.partitionBy("of")
        cells = cells.select("of", "cell", "bytes", F.coalesce("half", F.sum("bytes").over(node) / 2).alias("half"),
                             (F.col("before") + F.sum("bytes").over(ordered)).alias("up_to"),
                             (F.col("cell") == F.max("cell").over(node)).alias("last"))
        # The first cell that reaches half of a node's bytes.
        hit = cells.filter("up_to >= half or last").withColumn("n", F.row_number().over(ordered)).filter("n = 1").collect()
        for r in hit:
            lo, _, bits, _ = open_cells.pop(r["of"])
            shift = max(0, width - bits - CELL_BITS)
            before = r["up_to"] - r["bytes"]
            first, end = lo + (r["cell"] << shift), lo + (r["cell"] + 1 << shift) - 1
            if r["bytes"] > rounding and shift:
                open_cells[r["of"]] = (first, before, width - shift, r["half"])
            else:
                found[r["of"]] = end if r["up_to"] - r["half"] <= r["half"] - before else first - 1
    return found


def shard(docs: DataFrame, *, leaves: int | None = None, target_bytes: int | None = None,
          slot_rows: int = 20_000) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32, shard, slot.

    The number of shards is ``leaves``, or as many as shards of at most about
    ``target_bytes`` need; a power of two. size is the text's UTF-8 bytes plus 1,
    null counting as empty. Equal texts are one point, at the least of their
    sources and languages, and so share a shard, unless they are so many that a
    split must go through them. Slots number each shard's rows from 0 without
    gaps. Null sources and languages are values of their own. Only ``doc_id``,
    ``text``, ``source`` and ``lang`` are read.
    """
    spark, text = docs.sparkSession, text_of(docs)
    rows = saved(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                             F.xxhash64(text).alias("group"), F.xxhash64(F.col("source").cast("string")).alias("source"),
                             F.xxhash64(F.col("lang").cast("string")).alias("lang")), "rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    leaves = leaves or max(1, math.ceil(total / target_bytes))
    levels = math.ceil(math.log2(leaves))
    grain = max(1.0, total / 2 ** levels / 200)

    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.max("size").alias("each"),
                                       F.min("source").alias("source"), F.min("lang").alias("lang"))
    parts = F.least(F.lit(1 << PART_BITS), F.ceil(F.col("bytes") / grain)).cast("long")
    groups = saved(groups.withColumn("parts", parts), "groups")
    top = lambda name: F.shiftrightunsigned(name, 64 - VALUE_BITS)
    values = (F.least(F.lit((1 << VALUE_BITS) - 1), F.floor(F.log2("each") * (1 << VALUE_BITS - 5))), top("source"), top("lang"))
    tail = F.shiftleft(F.shiftrightunsigned("group", 64 - TEXT_BITS), PART_BITS) + F.col("part")
    points = groups.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "group", "part", "parts", (F.col("bytes") / F.col("parts")).alias("bytes"), F.lit(0).cast("long").alias("node"),
        F.array(*[F.shiftleft(v.cast("long"), TEXT_BITS + PART_BITS) + tail for v in values]).alias("positions"))
    for _ in range(levels):
        spread = points.groupBy("node").agg(F.array(*[
            F.max(F.expr(f"positions[{d}]")) - F.min(F.expr(f"positions[{d}]")) for d in range(len(DIMENSIONS))]).alias("wide"))
        nodes = {r["node"]: max(range(len(DIMENSIONS)), key=r["wide"].__getitem__) for r in spread.collect()}
        cuts = [(n, nodes[n], cut) for n, cut in _medians(points, nodes, grain / 10).items()]
        frame = spark.createDataFrame(cuts, "of long, dim int, cut long")
        points = saved(points.join(F.broadcast(frame), points["node"] == frame["of"]).select(
            "group", "part", "parts", "bytes", (2 * F.col("node") + F.expr("cast(positions[dim] > cut as long)")).alias("node"),
            "positions"), "points")

    homes = points.select("group", "part", F.col("node").cast("int").alias("shard"))
    rows = rows.join(groups.select("group", "parts"), "group")
    placed = saved(rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts")).join(homes, ["group", "part"])
                   .select("doc_id", "size", "text_crc32", "shard"), "placed")
    # Rows are numbered in cells of bounded size, which start where the ones before them end.
    cells = max(1, math.ceil(placed.count() / slot_rows))
    placed = placed.withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells)))
    counts = placed.groupBy("shard", "cell").count()
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    order = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")
    return (placed.withColumn("at", F.row_number().over(order)).join(first, ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("at") - 1).alias("slot")))
