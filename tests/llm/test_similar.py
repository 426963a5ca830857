"""Repeated stretches, sources apart and similar documents against plain versions, on rows made up here."""

from __future__ import annotations

import hashlib
import random

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from callstats.llm import divergence, divergence_sql, jaccard, periodic
from callstats.llm.common import likely_in

DOC = "doc_id long, text string, lang string, source string, runs string, root string"


def plain_runs(words, min_length, min_periods):
    """Every run by looking at each period in turn."""
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(min_length, min_periods * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted(((a, n, q) for (a, n), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("min_length", "min_periods"), [(24, 3), (5, 2), (1, 2)])
def test_runs_of_made_up_words(min_length, min_periods):
    rng = random.Random(min_length)
    for _ in range(60):
        texts = []
        for _ in range(rng.randint(0, 8)):
            words: list[int] = []
            for _ in range(rng.randint(0, 12)):
                unit = rng.choices(range(rng.choice((2, 3, 50))), k=rng.randint(1, 15))
                words += (unit * 9)[:len(unit) * rng.randint(1, 9) - rng.randint(0, len(unit) - 1)]
            texts.append(words)
        found = periodic.runs_of([np.array(t, np.uint64) for t in texts], min_length, min_periods)
        assert found == [plain_runs(t, min_length, min_periods) for t in texts]


def test_a_run_keeps_its_first_period(spark):
    long = "x y " * 50_000
    texts = [None, "", " \n", "a b c " * 10 + "d", "one " * 23, "one\t" * 24, long, "é 漢 " * 20, "é 漢 " * 20]
    docs = spark.createDataFrame([(i, t, None, None, "no", None) for i, t in enumerate(texts)], DOC)
    found = {r["doc_id"]: r for r in periodic.periodic_runs(docs).collect()}
    assert [found[i]["text"] for i in range(9)] == ["", "", "", "a b c d", ("one " * 23).strip(), "one", "x y", "é 漢", "é 漢"]
    assert [tuple(r) for r in found[3]["runs"]] == [(0, 30, 3)]
    assert found[6]["n_words"] == 100_000
    told = {r["doc_id"]: r for r in periodic.summarise_runs(periodic.periodic_runs(docs)).collect()}
    assert tuple(told[3])[1:6] == (1, 0, 30, 3, 10_000)
    assert told[3]["runs_sha256"] == hashlib.sha256(b"0,30,3\n").hexdigest()
    assert tuple(told[0])[1:6] == (0, None, None, None, None)
    assert told[0]["collapsed_sha256"] == told[0]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
    assert periodic.periodic_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic.periodic_runs(docs, min_periods=1)


def test_sources_apart_equal_sql(spark):
    rng = random.Random(4)
    terms = ["Été", "漢字", "a", "it's", "x-ray", "B2B", *["".join(rng.choices("abcde", k=3)) for _ in range(60)]]
    rows = [(i, rng.choice([None, "", "1 2 3", *[" ".join(rng.choices(terms, k=rng.randint(1, 80))) for _ in range(9)]]),
             rng.choice(["en", "en", "de", "", None]), rng.choice([None, "", "s1", "s2", "s3", "hot", "hot", "hot"]), None, None)
            for i in range(700)]
    rows += [(900, None, "rare", "s1", None, None), (901, "a b", "rare", "s2", None, None), rows[5], rows[5]]
    con = duckdb.connect()
    con.register("documents", pd.DataFrame(rows, columns=["doc_id", "text", "lang", "source", "runs", "root"]))
    want = con.execute(divergence_sql.SOURCE_DIVERGENCE).fetchall()
    docs = spark.createDataFrame(rows, DOC)
    found = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert sorted(found) == sorted(want)
    assert ("rare", "s1", "pair", "s2", 0, 1) in found
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def plain_components(rows, percent):
    """Smallest id reachable over links between any two documents."""
    sets = {}
    for i, t, *_ in rows:
        words = (t or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    least = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while True:
        before = dict(least)
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
        if before == least:
            return {i: (len(sets[i]), least[i]) for i in sets}


@pytest.mark.parametrize(("percent", "block"), [(90, 1024), (80, 5)])
def test_similar_documents(spark, monkeypatch, percent, block):
    """Chains of edited copies around the limit; small blocks split keys with many sets."""
    monkeypatch.setattr(jaccard, "BLOCK", block)
    rng = random.Random(percent)
    texts = [None, "", " \t", "one", "One", "one two", "one two three", "x " * 5000]
    for n in (4, 9, 12, 30, 200, 900):
        base = [f"w{rng.randint(0, 500)}" for _ in range(n)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, n // 25))):
                copy[rng.randrange(n)] = f"W{rng.randint(0, 500)}"
            texts.append("  ".join(copy))
            base = copy if rng.random() < 0.2 else base
    rows = [(i, t, "en", None, None, "no") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[9], rows[9], (None, texts[9], None, None, None, None)], DOC)
    found = jaccard.similar_documents(docs, percent=percent).collect()
    want = plain_components(rows, percent)
    assert len(found) == len(rows) + 3
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is not None} == want
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [want[9][1]]
    assert jaccard.similar_documents(docs.limit(0)).count() == 0


def test_only_sets_that_may_be_similar_are_sent(spark, monkeypatch):
    """Texts that share one half only have equal segments, but their bitmaps differ too much."""
    half = " ".join(f"a{i}" for i in range(300))
    texts = [f"{half} " + " ".join(f"b{k}x{i}" for i in range(30 + 4 * k)) for k in range(12)]
    texts += [" ".join(f"c{i}" for i in range(200)), " ".join(f"c{i}" for i in range(201))]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], DOC)
    sent, judged = [], jaccard.judged

    def counted(pairs, sets, percent):
        found = judged(pairs, sets, percent)
        sent.append((pairs.count(), found.count()))
        return found

    monkeypatch.setattr(jaccard, "judged", counted)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_documents(docs).collect()}
    assert found == plain_components(list(enumerate(texts)), 90)
    assert all(pairs == compared for pairs, compared in sent)


def test_rows_left_out_before_a_join_have_no_partner(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, id) AS id", "cast(id % 5 AS string) AS name")
    keys = rows.filter("id % 100 = 3 OR id IS NULL").selectExpr("id AS of_id", "name AS of_name")
    left = likely_in(rows, ["id", "name"], keys, ["of_id", "of_name"])
    assert left.columns == ["id", "name"]
    found = {r["id"] for r in left.collect()}
    assert found >= {None, *range(3, 20_000, 100)}
    assert len(found) < 250
    assert likely_in(rows, ["id"], keys.limit(0), ["of_id"]).count() == 0


def test_a_block_names_fewer_pairs_than_it_has_sets():
    """Sets that could all be similar are joined by one pair each; refused pairs are not named again."""
    size = 60

    def named(refused, forest=True):
        same = [np.arange(size, dtype=np.int64) if c in ("node", "root") else np.full(size, 100 * (c == "n")) for c in
                ("key", "i", "j", "node", "root", "n")]
        bits = pa.array([[7] * jaccard.PARTS] * size, pa.list_(pa.int64()))
        batch = pa.RecordBatch.from_arrays([*map(pa.array, same), bits, pa.array(refused, pa.list_(pa.int64()))],
                                           ["key", "i", "j", "node", "root", "n", "bits", "refused"])
        return [(r["a"], r["b"]) for made in jaccard._compared(90, forest)(iter([batch])) for r in made.to_pylist()]

    assert named([None] * size) == [(0, i) for i in range(1, size)]
    others = named([list(range(1, size)), *[[0]] * (size - 1)])
    assert others == [(1, i) for i in range(2, size)]
    assert len(named([None] * size, forest=False)) == size * (size - 1) // 2
