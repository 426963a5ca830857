"""Entry points over a folder of tables: each applies one text operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstats.llm import (divergence, exact, jaccard, language_id, mixing, packing, repeats, rules, secret_scan,
                           sharding, simhash, tokens)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat an earlier one but for white space, and which row stays."""
    found = exact.exact_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups they link."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "fingerprint", "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    chosen = mixing.choose_copies(table(spark, tables_dir, "documents"))
    rows = chosen.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "repeats")))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                       "source", "copies")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each text and whether the quality rules keep it."""
    judged = rules.judge_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return judged.select("doc.doc_id", *rules.COUNTS, "base_failed", "kept", "rule")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), with_ids=False)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds 512 tokens."""
    return tokens.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, and each document's place in its shard."""
    placed = sharding.shard(table(spark, tables_dir, "documents"), leaves=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document, by kind and place."""
    return secret_scan.scan_secrets(table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document; a third of the documents is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    samples = language_id.language_samples(docs.filter(~held_out))
    found = language_id.identify_languages(docs, samples)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in passages of 400 bytes that occur elsewhere too."""
    found = repeats.repeated_passages(table(spark, tables_dir, "documents"), keep_first=False)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        "kept_sha256")


def sources_apart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms each uses most beyond its language."""
    return divergence.source_divergence(table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word shingles."""
    found = jaccard.similar_documents(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")
