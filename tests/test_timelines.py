"""Reports through time against SQL, and their rules on made-up rows."""

from __future__ import annotations

import os
import random

import pytest

from callstats.operators import timelines_sql
from callstats.operators import timelines as T
from callstats.plans import timelines
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for
from tests.rows import frame, leg_tables, queue_call, ts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["balance_chain_audit", "deposits_after_calls", "silent_periods", "operator_work_sessions"])
def test_report_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    assert assert_same_rows(getattr(timelines, name)(spark, path), duck_for(path), getattr(timelines_sql, name.upper()))


def test_one_wrong_balance_gives_two_rows(spark):
    moves = [(1, 100, 10), (2, 110, -5), (3, None, 7), (4, 112, 1), (5, 999, 1), (6, 114, 0)]
    rows = [{"id": i, "UserID": 1, "DateCreated": ts(i), "BeforeBalance": b, "Amount": a, "TypeID": 1} for i, b, a in moves]
    found = {r["id"]: (float(r["expected"]), float(r["difference"])) for r in T.balance_chain_audit(frame(spark, "user_transactions", rows)).collect()}
    assert found == {5: (1.13, 8.86), 6: (10.0, -8.86)}


def test_sessions_cross_midnight_and_count_overlaps_once(spark):
    calls = [queue_call(1, ts(5, 23, 50), waiting=0, polling=0, servicing=1_200_000),
             queue_call(2, ts(6, 0, 5), waiting=0, polling=0, servicing=600_000),
             queue_call(3, ts(6, 1, 15), waiting=0, polling=0, servicing=60_000),
             queue_call(4, ts(6, 3), waiting=0, polling=0, servicing=60_000)]
    found = T.operator_work_sessions(frame(spark, "queue_calls", calls + calls[:1]),
                                     *leg_tables(spark, [(1, ts(6, 3), ts(6, 3, 2), "+1")])).orderBy("started").collect()
    assert [(r["started"], r["ended"], r["busy_s"]) for r in found] == [
        (ts(5, 23, 50), ts(6, 1, 16), 25 * 60 + 60), (ts(6, 3), ts(6, 3, 2), 120)]
