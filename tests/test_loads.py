"""Load steps against SQL, and their rules on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from callstats.operators import loading as LD
from callstats.operators import loading_sql
from callstats.operators.legs import outgoing_legs
from callstats.plans import loads as P
from callstats.sources import store
from callstats.sources.tables import SCHEMAS, Tables
from tests.compare import assert_same_rows

CASES = ["load_queue_calls", "load_agent_attempts", "load_call_legs", "load_accounts",
         "load_user_transactions", "load_first_deposits"]


@pytest.mark.parametrize("name", CASES)
def test_load_matches_sql(spark, mid_dir, duck_mid, name):
    rows = assert_same_rows(getattr(P, name)(spark, mid_dir), duck_mid, getattr(loading_sql, name.upper()))
    assert rows


def _queue_row(i, to_dn="1017", servicing=1000):
    t = dt.datetime(2026, 1, 5, 10, 0, 0)
    return (i, f"CALL{i}", "800", t, t, 10, 20, servicing, 1, "+100", "name", to_dn)


def test_copies_collapse_and_conflicts_are_quarantined(spark):
    # Made-up rows: id 1 twice as an exact copy, id 2 twice with different values.
    rows = [_queue_row(1), _queue_row(1), _queue_row(2), _queue_row(2, to_dn="1018"), _queue_row(3)]
    df = spark.createDataFrame(rows, SCHEMAS["queue_calls"])
    counted = LD.counted_by_id(df)
    loaded, quarantine = LD.load_queue_calls(counted), LD.conflicting_rows(counted)
    assert sorted(r.id for r in loaded.collect()) == [1, 3]
    assert sorted(r.id for r in quarantine.collect()) == [2, 2]
    assert {r.day for r in loaded.collect()} == {dt.date(2026, 1, 5)}


def test_schema_mismatch_fails(spark):
    # A made-up file with the wrong columns and types.
    path = os.path.join(tempfile.mkdtemp(prefix="callstats-schema-"), "user_transactions.parquet")
    spark.createDataFrame([(1, 2)], "id long, UserID int").write.parquet(path)
    with pytest.raises(ValueError, match="schema differs"):
        P.load_user_transactions(spark, os.path.dirname(path))


def test_repeated_account_id_fails(spark):
    base = tempfile.mkdtemp(prefix="callstats-accounts-")
    # Made-up accounts sharing one ID.
    t = dt.datetime(2026, 1, 1)
    rows = [(7, "a", "a@x", 1, 1, t, t, 0, 0, "1.2.3.4"), (7, "b", "b@x", 1, 1, t, t, 0, 0, None)]
    spark.createDataFrame(rows, SCHEMAS["accounts"]).write.parquet(os.path.join(base, "accounts.parquet"))
    with pytest.raises(ValueError, match="more than once"):
        P.load_accounts(spark, base)


def test_load_job_publishes_by_day_and_rerun_keeps_ids_once(spark, small_dir):
    out = tempfile.mkdtemp(prefix="callstats-load-")
    P.run_load_queue_calls(spark, small_dir, out)
    P.run_load_queue_calls(spark, small_dir, out)
    table = store.read_current(spark, f"{out}/queue_calls")
    assert table.count() == table.select("id").distinct().count() > 0
    assert "day" in table.columns
    assert len(store.versions(spark, f"{out}/queue_calls")) == 2


def test_a_load_reads_its_source_once(spark, small_dir):
    """Outputs and counts come from one pass: one scan and one shuffle of the raw table."""
    t = Tables(spark, small_dir)
    plan = LD.counted_by_id(t.queue_calls)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    out = tempfile.mkdtemp(prefix="callstats-once-")
    found = P.run_load_call_legs(spark, small_dir, out)
    parts = {n: spark.read.parquet(found[n]) for n in ("table", "quarantine", "resolved")}
    assert (parts["table"].count(), parts["quarantine"].count()) == (found["rows"], found["conflicts"])
    want = outgoing_legs(t.call_segments, t.call_participants, t.party_info)
    assert want.exceptAll(parts["resolved"].select(*want.columns)).count() == 0 and want.count() == parts["resolved"].count()


def test_first_deposit_job_reports_flag_counts(spark, mid_dir):
    out = tempfile.mkdtemp(prefix="callstats-ftd-")
    result = P.run_load_first_deposits(spark, mid_dir, out)
    assert result["provider_known_false"] > 0 and result["channel_known_false"] > 0
