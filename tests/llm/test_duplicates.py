"""Exact and near duplicates and repeated passages against brute force, on texts made up here."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from callstats.llm import exact, repeats, simhash
from callstats.llm.common import keep_marked
from callstats.operators.components import connected_components

DOC = "doc_id long, text string, lang string, source string, kept string"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, copies but for white space, near copies, shared passages, odd and repeated rows."""
    rng = random.Random(3)
    base = [prose(rng, rng.randint(5, 300)) for _ in range(40)]
    passage = prose(rng, 150)
    made = [*base, *base[:10], *[t.replace(" ", " \n ", 3) for t in base[5:15]],
            *[t + " " + w for t in base[10:20] for w in ("a", "b")],
            *[prose(rng, 30) + passage + prose(rng, 30) for _ in range(5)],
            "ab cd " * 300, "", None, " \t\n", "é" * 500, "x" * 30_000]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", "no") for i, t in enumerate(made)]
    return [*rows, rows[3], rows[3], (None, base[2], None, None, None), (None, "alone", None, None, None)]


def test_exact_duplicates(spark, texts):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups: dict = {}
    for i, t, *_ in texts:
        groups.setdefault(norm(t), []).append(i)
    docs = spark.createDataFrame(texts, DOC)
    for options in ({}, {"key_bits": 3, "bucket_entries": 2, "directory_bits": 6}):
        found = exact.exact_duplicates(docs, **options).collect()
        assert len(found) == len(texts)
        by_sha = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
        for r in found:
            ids = by_sha[r["text_sha256"]]
            keep = min((i for i in ids if i is not None), default=None)
            assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(ids), r["doc_id"] == keep)
    kept = keep_marked(docs, exact.exact_duplicates(docs))
    assert kept.columns == docs.columns
    assert sorted(norm(r["text"]) for r in kept.collect()) == sorted(groups)
    assert exact.exact_duplicates(docs.limit(0)).count() == 0


def test_full_buckets_are_split_and_the_directory_doubles():
    assert exact.split_buckets({0: 5, 7: 4}, 10, 3) == [0] * 8
    assert exact.split_buckets({0: 5, 7: 6}, 10, 3) == [0] * 4 + [4] * 4
    assert exact.split_buckets({0: 9, 1: 9}, 10, 3) == [0, 1, 2, 2, 4, 4, 4, 4]


def test_owners_chain_texts_that_share_a_key(spark):
    texts = ["red", "blue", "red", "green", "blue", "red"]
    made = spark.createDataFrame([(i, 5 << 60, t, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(texts)],
                                 "doc_id long, key long, text string, text_sha256 string").repartition(3)
    _, index = exact.build_index(made, made, 10, 4)
    entries = index.collect()
    assert sorted(r["link"] for r in entries) == [1, 2, 3]
    assert {(r["text_sha256"], r["keep_id"], r["group_size"]) for r in entries} == {
        (hashlib.sha256(t.encode()).hexdigest(), texts.index(t), texts.count(t)) for t in texts}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The Cat sat\ton  the mat the cat sat on the mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text) == want
    assert simhash.simhash("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


def test_words_four_bits_apart_share_a_key():
    rng = np.random.default_rng(1)
    bits = rng.integers(0, 1 << 63, 3000, np.uint64) << np.uint64(1)
    near = bits.copy()
    for i in range(len(near)):
        for b in rng.choice(64, 4, replace=False):
            near[i] ^= np.uint64(1) << np.uint64(b)
    keys = [set(zip(*(x.tolist() for x in simhash.golay_keys(v)))) for v in (bits, near)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(3000))


def test_one_copy_stays_where_ids_are_null_or_shared(spark):
    rng = random.Random(12)
    one, two, three = (prose(rng, 200) for _ in range(3))
    rows = [(i, t, "en", None, None) for i, t in [
        (None, one), (None, one.replace(" ", "  ", 1)), (None, one.replace(" ", "\n", 2)), (None, two),
        (5, three), (5, three.replace(" ", "\t", 1)), (5, three), (7, three)]]
    docs = spark.createDataFrame(rows, DOC)
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        kept = stage(spark, docs, "").collect()
        assert sorted(" ".join(r["text"].split()) for r in kept) == sorted((one, two, three))
        assert sorted(r["doc_id"] or 0 for r in kept) == [0, 0, 5]


def components(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates(spark, texts):
    docs = spark.createDataFrame([t for t in texts if t[0] is not None], DOC)
    prints = {i: simhash.simhash(t) for i, t, *_ in texts if i is not None}
    want = components(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4])
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert all((r["component_id"], r["fingerprint"]) == (want[r["doc_id"]], f"{prints[r['doc_id']]:016x}") for r in found)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = list(range(60))
    random.Random(2).shuffle(chain)
    edges = [*zip(chain, chain[1:]), (100, 101), (101, 100), (7, 7)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in chain}, 100: 100, 101: 100}


@pytest.mark.parametrize("keep_first, frequent", [(False, 1000), (True, 1000), (False, 1), (True, 1)])
def test_repeated_passages(spark, texts, keep_first, frequent):
    rows = [t for t in texts if t[0] is not None][:-2]
    seen: dict[bytes, int] = {}
    data = [(t or "").encode() for _, t, *_ in rows]
    for t in data:
        for i in range(len(t) - 399):
            seen[t[i:i + 400]] = seen.get(t[i:i + 400], 0) + 1
    found = {r["doc_id"]: r for r in repeats.repeated_passages(
        spark.createDataFrame(rows, DOC), keep_first=keep_first, frequent=frequent).collect()}
    assert len(found) == len(rows)
    before = set()
    for (i, *_), t in zip(rows, data):
        gone = bytearray(len(t))
        for a in range(len(t) - 399):
            window = t[a:a + 400]
            if window in before if keep_first else seen[window] > 1:
                gone[a:a + 400] = b"\1" * 400
            before.add(window)
        kept = bytes(c for c, g in zip(t, gone) if not g)
        assert found[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest(), i
        assert sum(b - a for a, b in found[i]["spans"]) == sum(gone)


def test_longest_previous_factors():
    rng = random.Random(11)
    for _ in range(20):
        block = "".join(rng.choices("abc", k=90))
        text = "".join(rng.choice([block, block[::-1], rng.choice("abc") * rng.randint(1, 80)]) for _ in range(12)).encode()
        if len(text) < 400:
            continue
        ranks = repeats.suffix_ranks(np.frombuffer(text, np.uint8), 200)
        suffixes = np.argsort(ranks[200], kind="stable")
        found = repeats.longest_previous(suffixes, repeats.common_bytes(ranks, suffixes))
        for i, got in zip(suffixes.tolist(), found.tolist()):
            want = max((n for n in (64, 128, 192, 200) if text.find(text[i:i + n], 0, i + n - 1) >= 0), default=0)
            assert got == want, i


def test_windows_of_a_frequent_anchor_go_to_several_owners():
    rng = random.Random(12)
    core = prose(rng, 60).encode()[:150]
    owners = set()
    for _ in range(50):
        text = prose(rng, 120).encode()[:350] + core + prose(rng, 120).encode()[:350]
        parts = repeats.parted(text, 150, 350, 7, 380, 400)
        assert [p[0] for p in parts] == [150, *[p[1] + 1 for p in parts[:-1]]] and parts[-1][1] == 350
        owners |= {owner for _, _, owner in parts}
    assert len(owners) > 100
