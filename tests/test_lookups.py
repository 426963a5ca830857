"""Sweeps and selection by rank against plain versions, on rows made up here."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from callstats.operators import dropped, geo, present
from callstats.sources.tables import SCHEMAS
from tests.rows import attempt, frame, queue_call, ts


def test_each_address_gets_the_range_that_holds_it(spark):
    """Ranges within a block, over many blocks, next to each other and of one address, with gaps."""
    rng = random.Random(1)
    cuts = sorted({0, 2**32, *(rng.randrange(2**32) for _ in range(60)), *(rng.randrange(5 << 16, 6 << 16) for _ in range(60))})
    ranges = [(a, b - 1 if rng.random() < 0.7 else (a + b - 1) // 2) for a, b in zip(cuts, cuts[1:]) if rng.random() < 0.8]
    ranges.append((ranges[-1][1] + 1, ranges[-1][1] + 1))
    rows = [(a, b, f"isp{a}", None, "c", "r", "t", None, "1,5", "2") for a, b in ranges]
    edges = [x + d for a, b in ranges for x in (a, b) for d in (-1, 0, 1)]
    found = [x for x in [*edges, *(rng.randrange(2**32) for _ in range(300))] if 0 <= x < 2**32] + [None] * 5 + [ranges[0][0]] * 50
    df = spark.createDataFrame(list(enumerate(found)), "id long, ip_num long")
    got = geo.with_geo(df, spark.createDataFrame(rows, SCHEMAS["geo_ranges"]))
    assert got.columns == ["id", "ip_num", *geo.GEO_COLUMNS]
    want = {i: next((f"isp{a}" for a, b in ranges if x is not None and a <= x <= b), None) for i, x in enumerate(found)}
    assert {r["id"]: r["isp"] for r in got.collect()} == want
    assert {r["lat"] for r in got.collect()} == {None, "1.5"}
    empty = geo.with_geo(df, spark.createDataFrame([], SCHEMAS["geo_ranges"]))
    assert empty.count() == len(found) and empty.filter("isp is not null").count() == 0


@pytest.mark.parametrize("order", [[("n", True)], [("n", False)], [("day", False), ("n", True)], [("t", True), ("n", False)],
                                   [("name", True), ("n", True)], [("x", False), ("day", True), ("n", True)]])
def test_rows_by_rank_equal_a_full_sort(spark, monkeypatch, order):
    """Most rows share one day; some values are null."""
    monkeypatch.setattr(present, "SORTED", 20)
    monkeypatch.setattr(present, "PARTS", 5)
    rng = random.Random(2)
    rows = [(n, dt.date(2026, 1, rng.choice((1, 1, 1, 2, 9))), rng.choice((None, ts(1, n % 24), ts(2, 0, 0, n % 7))), f"c{n % 9}",
             rng.choice((None, 0.1, 0.1, rng.random()))) for n in range(400)]
    df = spark.createDataFrame(rows, "n long, day date, t timestamp_ntz, name string, x double").repartition(3).cache()
    least = (-1, dt.date.min, dt.datetime.min, "", -1.0)
    want = list(rows)
    for name, ascending in reversed(order):
        at = df.columns.index(name)
        want.sort(key=lambda r: least[at] if r[at] is None else r[at], reverse=not ascending)
    for start in (0, 3, 199, 333, 395):
        got = present.rows_from(df, order, start, min(8, 400 - start), 400).collect()
        assert {r["n"] for r in got} == {r[0] for r in want[start:start + 8]}, start


def test_a_middle_page_sorts_one_range(spark, monkeypatch):
    monkeypatch.setattr(present, "SORTED", 1000)
    df = spark.range(100_000)
    shown = present.page(df, [("id", False)], "6000")
    assert [r["id"] for r in shown.collect()] == list(range(99_999 - 5999 * 8, 99_999 - 6000 * 8, -1))
    plan = shown._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in plan and "id#" in plan.split("Filter")[1]


def test_only_calls_on_the_lost_list_are_grouped(spark):
    attempts = frame(spark, "agent_attempts", [attempt(1, ts(1), ts(1), call_id="C1", reason="Poll expired"),
                                               attempt(2, ts(1), ts(1), call_id="C9", reason="Poll expired")])
    calls = frame(spark, "queue_calls", [queue_call(1, ts(1)), queue_call(2, ts(1), call_id="C1", caller="+200"), queue_call(3, ts(1))])
    got = dropped.dropped_calls_with_caller(attempts, calls)
    assert {(r["id"], r["caller"], r["queue_rows"]) for r in got.collect()} == {(1, "+100", 2), (2, None, 0)}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") > plan.index("min_by")
