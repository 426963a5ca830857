"""Report rules on small made-up rows, checked against hand results or brute force."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from callstats.functions.clock import hms, hms_to_seconds, mean_seconds
from callstats.operators import balances as B
from callstats.operators import callers as K
from callstats.operators import calls as C
from callstats.operators import daily as D
from callstats.operators import present
from callstats.sources import report_file
from callstats.sources.partitioned import PartitionedStore
from callstats.sources.tables import SCHEMAS
from callstats.streaming.daily import FACT_SCHEMA, DailyFigures, counted_rows
from tests.rows import attempt, frame, leg_tables, queue_call, ts


def test_daily_windows_are_open_and_copies_count_once(spark):
    # Made-up calls: local time = stored - 3 h.
    q = frame(spark, "queue_calls", [
        queue_call(1, ts(10, 3)),            # local 10 Jan 00:00 exactly: no day
        queue_call(2, ts(10, 4)),            # local 10 Jan 01:00
        queue_call(2, ts(10, 4)),            # exact copy of id 2
        queue_call(3, ts(10, 5), servicing=0),   # not answered
        queue_call(4, ts(11, 2, 59, 59)),    # local 10 Jan 23:59:59
    ])
    a = frame(spark, "agent_attempts", [
        attempt(1, ts(10, 0), ts(10, 0, 1)),          # starts exactly at midnight: no day
        attempt(2, ts(10, 23, 59), ts(11, 0, 1)),     # crosses midnight: no day
        attempt(3, ts(10, 8), None),                  # no end: no day
        attempt(4, ts(10, 9), ts(10, 9, 1)),
        attempt(5, ts(10, 9), ts(10, 9, 1), reason="Poll expired"),
        attempt(6, ts(10, 9), ts(10, 9, 1), reason=None),
    ])
    segs, parts, party = leg_tables(spark, [
        (1, ts(9, 21), ts(9, 21, 5), "+1"),    # local 10 Jan 00:00 exactly: no day
        (2, ts(9, 22), ts(9, 22, 5), "+1"),    # local 10 Jan 01:00
        (3, ts(10, 20, 59), ts(10, 21, 1), "+1"),  # local crosses midnight: no day
    ])
    report = D.daily_call_report(spark, q, a, segs, parts, party, as_of="2026-01-12", first_day="2026-01-09")
    rows = {r.day: r for r in report.collect()}
    assert [r.day for r in report.collect()] == [dt.date(2026, 1, 11), dt.date(2026, 1, 10), dt.date(2026, 1, 9)]
    day = rows[dt.date(2026, 1, 10)]
    assert (day.in_calls, day.out_calls, day.missed_calls) == (2, 1, 1)
    assert (day.talk_s, day.ivr_s, day.ringing_s) == (60, 1, 2)
    before = rows[dt.date(2026, 1, 9)]
    assert (before.in_calls, before.out_calls, before.missed_calls) == (0, 0, 0)
    for day, row in rows.items():
        window = dt.datetime.combine(day, dt.time()), dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        assert C.incoming_kpi_window(q, *window).first()[0] == row.in_calls
        assert C.outgoing_kpi_window(segs, parts, party, *window).first()[0] == row.out_calls
        assert C.missed_kpi_window(a, *window).first()[0] == row.missed_calls
    empty = rows[dt.date(2026, 1, 11)]
    assert (empty.in_calls, empty.talk_s, empty.out_calls, empty.missed_calls) == (0, None, 0, 0)


def test_incremental_figures_equal_the_report_whatever_the_batches(spark):
    q = [queue_call(i, ts(10 + i % 3, 5 + i), servicing=1000 * i) for i in range(1, 9)]
    a = [attempt(i, ts(10 + i % 2, 9), ts(10 + i % 2, 9, 1)) for i in range(1, 7)]
    segs, parts, party = leg_tables(spark, [(i, ts(10, 10 + i), ts(10, 10 + i, 1), "+1") for i in range(1, 4)])
    qa, aa = frame(spark, "queue_calls", q), frame(spark, "agent_attempts", a)
    root = tempfile.mkdtemp(prefix="callstats-figures-")
    figures = DailyFigures(spark, root)
    # Batch two re-sends copies of batch one's rows and a late row for an old day.
    figures.merge(counted_rows(qa.filter("id <= 4"), aa.filter("id <= 3"), segs.filter("id = 1"), parts, party), "b1")
    figures.merge(counted_rows(qa, aa, segs, parts, party), "b2")
    assert figures.merge(counted_rows(qa, aa, segs, parts, party), "b2") is False
    got = figures.report(first_day="2026-01-09", as_of="2026-01-14").collect()
    want = D.daily_call_report(spark, qa, aa, segs, parts, party, first_day="2026-01-09",
                               as_of="2026-01-14").collect()
    assert got == want


def test_operator_counts_drop_copies_nulls_and_exclusions(spark):
    since = "2026-01-10 00:00:00"
    q = frame(spark, "queue_calls", [
        queue_call(1, ts(10, 3)),               # local == since: not after it
        queue_call(2, ts(10, 3, 0, 1)),
        queue_call(2, ts(10, 3, 0, 1)),         # copy
        queue_call(3, ts(10, 4), to_dn=None),
        queue_call(4, ts(10, 4), to_dn="9999"),
        queue_call(5, ts(10, 4), servicing=None),
    ])
    a = frame(spark, "agent_attempts", [attempt(1, ts(10, 1), ts(10, 2)), attempt(1, ts(10, 1), ts(10, 2)),
                                        attempt(2, ts(10, 1), ts(10, 2), ag_num=None)])
    segs, parts, party = leg_tables(spark, [(1, ts(10, 1), ts(10, 2), "+1")])
    rows = C.calls_by_operator(q, a, segs, parts, party, since).collect()
    assert [tuple(r) for r in rows] == [("1017", 1, 1, 1)]


def test_weekday_labels_stop_at_a_gap(spark):
    df = spark.createDataFrame([(1, 5), (2, 6), (4, 7), (5, 8)], "weekday int, n int")
    assert [r.day_label for r in C.label_weekdays(df).collect()] == ["Monday", "Tuesday", "4", "5"]


@pytest.mark.parametrize("text,page,first,count", [
    ("2", 2, 9, 8), ("abc", 1, 1, 8), ("99", 3, 17, 4), ("0", 1, 1, 8), ("-3", 1, 1, 8),
    ("2.0", 1, 1, 8), (" 3 ", 3, 17, 4)])
def test_pages_clamp_like_the_site(spark, text, page, first, count):
    df = spark.range(1, 21).withColumnRenamed("id", "n")
    rows = present.page(df, [("n", True)], text).collect()
    assert [r.n for r in rows] == list(range(first, first + count))
    assert {(r.page, r.pages) for r in rows} == {(page, 3)}
    assert [r.row_in_page for r in rows] == list(range(1, count + 1))


def test_empty_list_has_no_page_rows(spark):
    assert present.page(spark.range(0), [("id", False)], "1").count() == 0


def test_mean_seconds_round_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 1499), (1, 1500), (2, 1500), (3, 499), (4, None)], "g int, ms long")
    got = {r.g: r.s for r in df.groupBy("g").agg(mean_seconds("ms").alias("s")).collect()}
    assert got == {1: 1, 2: 2, 3: 0, 4: None}


def test_hms_round_trip(spark):
    df = spark.createDataFrame([(0,), (59,), (3725,), (90061,), (None,)], "s long")
    rows = df.select("s", hms(F.col("s")).alias("t")).select("s", "t", hms_to_seconds(F.col("t")).alias("back")).collect()
    assert [r.t for r in rows] == ["0:00:00", "0:00:59", "1:02:05", "25:01:01", None]
    assert all(r.back == r.s for r in rows)


def test_report_file_round_trip_and_field_check(spark):
    root = tempfile.mkdtemp(prefix="callstats-report-")
    report = spark.createDataFrame(
        [(dt.date(2026, 1, 2), 3, 61, 5, None, 1, 0), (dt.date(2026, 1, 1), 0, None, None, None, 0, 2)],
        "day date, in_calls long, talk_s long, ivr_s long, ringing_s long, out_calls long, missed_calls long")
    report_file.write_report_csv(report, f"{root}/report")
    back = report_file.read_report_csv(spark, f"{root}/report").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in report.collect()]
    # A made-up report file whose row has six fields instead of seven.
    bad = os.path.join(root, "bad", "v00000000000000000001-x")
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0.csv"), "w") as f:
        f.write("2026-01-01,1,0:00:01,0:00:01,0:00:01,1\n")
    open(os.path.join(bad, "_SUCCESS"), "w").close()
    with pytest.raises(Exception):
        report_file.read_report_csv(spark, os.path.join(root, "bad")).collect()


def _tx(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["user_transactions"])


def test_balance_ties_nulls_and_day_bound(spark):
    t = dt.datetime
    tx = _tx(spark, [
        (1, 7, t(2026, 1, 10), 500, 1, 1), (2, 7, t(2026, 1, 10), 700, 1, 1),   # tie: larger id wins
        (3, 7, t(2026, 1, 31, 0, 0, 1), 900, 1, 1),                              # after hi at 00:00
        (4, 8, t(2026, 1, 5), 300, 1, 1), (5, 8, t(2026, 1, 6), None, 1, 1),    # null is no candidate
        (6, 9, t(2026, 1, 5), 0, 1, 1),                                          # zero kept in as_of
    ])
    got = {r.UserID: r.balance for r in B.balance_as_of(tx, "2026-01-01", hi="2026-01-31").collect()}
    assert got == {7: Decimal("7.0000"), 8: Decimal("3.0000"), 9: Decimal("0.0000")}
    snap = {r.UserID for r in B.balance_snapshot(tx, "2026-01-01", hi="2026-01-31").collect()}
    assert snap == {7, 8}


def test_month_end_grid_matches_one_query_per_date(spark):
    import random
    rnd = random.Random(7)
    t0 = dt.datetime(2025, 9, 1)
    rows = []
    for i in range(400):
        user = rnd.choice([1, 2, 3, 4, 5, 6])
        when = t0 + dt.timedelta(hours=rnd.randrange(0, 24 * 200))
        if rnd.random() < 0.05:
            when = when.replace(hour=0, minute=0, second=0)
        bal = rnd.choice([None, 0, 0, 100, 250, -40, 1234])
        rows.append((i, user, when, bal, 0, 1))
    tx = _tx(spark, rows)
    dates = ["2025-10-31", "2025-11-30", "2025-12-31", "2026-01-31", "2026-02-28"]
    lo = "2025-09-15 00:00:00"
    grid = B.month_end_snapshots(tx, dates, lo).collect()
    brute = []
    for d in dates:
        brute += [(dt.date.fromisoformat(d), r.UserID, r.balance, r.last_date)
                  for r in B.balance_snapshot(tx, lo, hi=d).collect()]
    assert sorted(tuple(r) for r in grid) == sorted(brute)
    sums = {r.snapshot_date: tuple(r)[2:5] for r in B.month_end_summaries(tx, dates, lo).collect()}
    for d in dates:
        one = B.balance_summary(tx, lo, hi=d).first()
        assert sums[dt.date.fromisoformat(d)] == (one.users_found, one.nonzero_rows, one.filtered_out)
    change = {(r.snapshot_date, r.UserID): (r.prev_balance, r.balance) for r in B.balance_month_change(tx, dates, lo).collect()}
    for p, d in zip(dates, dates[1:]):
        now = {r.UserID: r.balance for r in B.balance_as_of(tx, lo, hi=d).collect()}
        before = {r.UserID: r.balance for r in B.balance_as_of(tx, lo, hi=p).collect()}
        for u in set(now) | set(before):
            assert change[(dt.date.fromisoformat(d), u)] == (before.get(u), now.get(u))


def test_callbacks_match_brute_force(spark):
    import random
    rnd = random.Random(3)
    callers = ["+1", "+2", " +3 ", "anonymous", "+4"]
    calls = []
    for i in range(120):
        start = ts(10) + dt.timedelta(minutes=rnd.randrange(0, 6 * 24 * 60))
        calls.append(queue_call(i, start, servicing=0, caller=rnd.choice(callers)))
    base = calls[0]["time_start"]
    legs = [(1000, base, base, "+1"), (1001, base + dt.timedelta(hours=24), base, "+1")]
    for j in range(60):
        start = ts(10) + dt.timedelta(minutes=rnd.randrange(0, 6 * 24 * 60))
        legs.append((2000 + j, start, start, rnd.choice(["+1", "+2", "+3", "+4"])))
    q = frame(spark, "queue_calls", calls)
    segs, parts, party = leg_tables(spark, legs)
    got = {r.queue_call_id: (r.called_back, r.first_callback_at)
           for r in K.missed_callers_without_callback(q, segs, parts, party).collect()}
    want = {}
    for c in calls:
        who = c["from_userpart"].strip()
        if who.lower() == "anonymous":
            continue
        hits = [s for _, s, _, n in legs if n == who and c["time_start"] <= s <= c["time_start"] + dt.timedelta(hours=24)]
        want[c["id"]] = (bool(hits), min(hits) if hits else None)
    assert got == want


def test_approx_distinct_is_exact_for_small_days(spark):
    rows = [(dt.date(2026, 1, 1) + dt.timedelta(days=n), f"+{k}") for n in range(1, 100, 7) for k in range(n)]
    q = frame(spark, "queue_calls", [
        queue_call(i, dt.datetime.combine(d, dt.time(12)), caller=c) for i, (d, c) in enumerate(rows)])
    got = {r.day: r.callers_approx for r in K.distinct_callers_by_day_approx(q).collect()}
    assert got == {dt.date(2026, 1, 1) + dt.timedelta(days=n): n for n in range(1, 100, 7)}


def test_partitioned_store_replaces_whole_partitions(spark):
    schema = "d date, u long, v long"
    root = tempfile.mkdtemp(prefix="callstats-store-")
    store = PartitionedStore(spark, root, "d", spark.createDataFrame([], schema).schema)
    d1, d2, d3 = dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31)
    store.replace(spark.createDataFrame([(d1, 1, 10), (d1, 2, 20), (d2, 1, 11), (d2, 2, 21)], schema), [d1, d2])
    batch = spark.createDataFrame([(d2, 1, 12), (d3, 1, 13)], schema)
    store.replace(batch, [d2, d3])
    store.replace(batch, [d2, d3])
    rows = sorted(tuple(r) for r in store.read().collect())
    assert rows == [(d1, 1, 10), (d1, 2, 20), (d2, 1, 12), (d3, 1, 13)]
    store.replace(spark.createDataFrame([], schema), [d3])
    assert sorted(r.d for r in store.read().collect()) == [d1, d1, d2]


def test_top_callers_rank_ties_by_text(spark):
    q = frame(spark, "queue_calls", [queue_call(i, ts(10, 12), caller=c, servicing=s)
                                     for i, (c, s) in enumerate([("+2", 1), ("+1", 0), ("+3", 1), ("+3", 0),
                                                                 (" ANONYMOUS", 1), (None, 1)])])
    rows = [tuple(r) for r in K.top_callers(q, k=2, since="2026-01-01 00:00:00").collect()]
    assert rows == [(1, "+3", 2, 1), (2, "+1", 1, 0)]


def test_transfer_chain_keeps_missing_parties_as_null(spark):
    segs = frame(spark, "call_segments", [
        {"id": 1, "call_id": 5, "seq_order": 1, "type": 0, "src_part_id": 1, "dst_part_id": 2,
         "start_time": ts(10, 1), "end_time": ts(10, 2), "action_id": 1, "action_party_id": None},
        {"id": 2, "call_id": 5, "seq_order": 2, "type": 0, "src_part_id": 2, "dst_part_id": 99,
         "start_time": ts(10, 2), "end_time": ts(10, 3), "action_id": 3, "action_party_id": 2}])
    parts = frame(spark, "call_participants", [
        {"id": 1, "call_id": 5, "info_id": 10, "role": 0, "is_inbound": True, "end_status": 0},
        {"id": 2, "call_id": 5, "info_id": 20, "role": 0, "is_inbound": False, "end_status": 0}])
    party = frame(spark, "party_info", [
        {"id": 10, "role": 0, "dn_type": 13, "dn": "10000", "caller_number": "+1", "display_name": None},
        {"id": 20, "role": 0, "dn_type": 0, "dn": "1017", "caller_number": "1017", "display_name": "Op"}])
    row = K.call_transfer_chains(segs, parts, party).first()
    assert (row.legs, row.transfers, row.first_src_dn, row.last_dst_dn, row.path) == (2, 1, "10000", None, ["1017", None])




def test_jdbc_options_and_conformed_types(spark):
    from callstats.sources.jdbc import JdbcTable, conform, jdbc_options
    spec = JdbcTable("SELECT id, UserID FROM usertransactions", "id", 1, 1000, 8)
    opts = jdbc_options("jdbc:mysql://db/core", spec, {"user": "reader"})
    assert opts["dbtable"] == "(SELECT id, UserID FROM usertransactions) AS src"
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == \
        ("id", "1", "1000", "8")
    assert jdbc_options("u", JdbcTable("providers"), {})["dbtable"] == "providers"
    with pytest.raises(ValueError):
        jdbc_options("u", JdbcTable("t", "id", upper=9), {})
    raw = spark.createDataFrame([(1, "2")], "ProviderID int, Name string")
    assert conform(raw, "payment_providers").schema == SCHEMAS["payment_providers"]
    with pytest.raises(ValueError):
        conform(raw, "payment_providers", strict=True)


def test_strict_options(spark):
    from callstats.operators import dropped as R
    a = frame(spark, "agent_attempts", [attempt(1, ts(1, 1), ts(1, 2), reason="Poll expired"),
                                        attempt(2, ts(20, 1), ts(20, 2), reason="Poll expired"),
                                        attempt(3, ts(1, 1), ts(1, 2), reason="User requested")])
    assert [r.id for r in R.dropped_calls_list(a, "2026-01-10 00:00:00").collect()] == [2, 1]
    assert [r.id for r in R.dropped_calls_list(a, "2026-01-10 00:00:00", strict_since=True).collect()] == [2]
    df = spark.createDataFrame([(1, 5), (2, 6), (4, 7)], "weekday int, n int")
    assert [r.day_label for r in C.label_weekdays(df, strict=False).collect()] == ["Monday", "Tuesday", "Thursday"]


def test_a_batch_of_stored_rows_leaves_the_totals_alone(spark, tmp_path, monkeypatch):
    figures = DailyFigures(spark, str(tmp_path))
    rows = spark.createDataFrame([("in", 1, 2000, 1000, 1000, ts(6).date())], FACT_SCHEMA)
    assert figures.merge(rows, "first")
    # The totals are not looked up for copies, nor for a batch without rows.
    monkeypatch.setattr(figures, "merged", lambda batch_id: pytest.fail("looked up"))
    assert not figures.merge(rows, "copies")
    assert not figures.merge(rows.limit(0), "empty")
    assert [r.in_calls for r in figures.figures().collect()] == [1]


def test_replayed_batch_after_a_crash_counts_once(spark):
    q = frame(spark, "queue_calls", [queue_call(i, ts(10, 5 + i), servicing=1000 * i) for i in range(1, 6)])
    a = frame(spark, "agent_attempts", [attempt(i, ts(10, 9), ts(10, 9, 1)) for i in range(1, 4)])
    segs, parts, party = leg_tables(spark, [(1, ts(10, 10), ts(10, 10, 1), "+1")])
    rows = counted_rows(q, a, segs, parts, party)
    root = tempfile.mkdtemp(prefix="callstats-replay-")
    figures = DailyFigures(spark, root)
    store_rows = figures.facts.append

    def crash(_):
        raise RuntimeError("stopped after the totals were published")
    figures.facts.append = crash
    with pytest.raises(RuntimeError):
        figures.merge(rows, "b1")
    figures.facts.append = store_rows
    assert figures.merge(rows, "b1") is False
    assert figures.merge(rows, "b2") is False
    got = figures.report(first_day="2026-01-10", as_of="2026-01-11").collect()
    want = D.daily_call_report(spark, q, a, segs, parts, party, first_day="2026-01-10",
                               as_of="2026-01-11").collect()
    assert got == want and figures.facts.read().count() == 9


def test_chart_lists_of_tied_numbers_line_up(spark):
    from callstats.plans.customers import chart_lists
    ops = spark.createDataFrame([("1017", 5, 20, 1), ("01017", 10, 7, 2)],
                                "operator string, in_calls long, out_calls long, missed_calls long")
    row = chart_lists(ops).first()
    assert (row.in_list, row.out_list, row.missed_list) == ("10, 5", "7, 20", "2, 1")


def test_forecast_divides_by_the_weeks_that_have_calls(spark):
    from callstats.operators.forecast import incoming_volume_forecast
    # Two Mondays with ten calls each at 10:00 local time, made up for the test.
    q = frame(spark, "queue_calls", [queue_call(20 * d + i, ts(d, 13, i)) for d in (5, 12) for i in range(10)])
    rows = incoming_volume_forecast(spark, q, last_day="2026-01-18").collect()
    assert {r.expected_calls for r in rows if r.weekday == 1 and r.hour == 10} == {10.0}


def test_service_level_counts_ringing(spark):
    from callstats.operators.callers import service_level_by_day
    q = frame(spark, "queue_calls", [queue_call(1, ts(5, 9), waiting=15_000, polling=4_000),
                                     queue_call(2, ts(5, 9), waiting=15_000, polling=9_000)])
    assert service_level_by_day(q).first().in_time == 1


def test_tables_of_two_databases():
    from callstats.sources.jdbc import JdbcTable, jdbc_options
    calls = jdbc_options("jdbc:postgresql://calls/db", JdbcTable("callhistory"), {"user": "a"})
    users = jdbc_options("jdbc:postgresql://calls/db", JdbcTable("users", url="jdbc:mysql://site/db", properties={"user": "b"}),
                         {"user": "a"})
    assert (calls["url"], calls["user"]) == ("jdbc:postgresql://calls/db", "a")
    assert (users["url"], users["user"]) == ("jdbc:mysql://site/db", "b")


def test_balances_need_no_sort(spark):
    from callstats.operators.balances import balance_as_of
    tx = frame(spark, "user_transactions", [])
    assert "SortAggregate" not in balance_as_of(tx, hi="2026-01-31")._jdf.queryExecution().executedPlan().toString()


def test_one_trigger_takes_all_files(spark, tmp_path):
    from callstats.streaming.ingest import start_ingest_stream
    for i in range(5):
        frame(spark, "queue_calls", [queue_call(i, ts(5, 9))]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
    query = start_ingest_stream(spark, "queue_calls", f"{tmp_path}/feed", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    query.awaitTermination(60)
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 1
    assert spark.read.parquet(f"{tmp_path}/table").select("id").distinct().count() == 5
