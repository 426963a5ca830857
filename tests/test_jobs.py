"""Batch jobs and streams: files written, replaced and read back; restarts keep rows once."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from callstats.plans import daily as PD
from callstats.plans import month_end as M
from callstats.sources import store
from callstats.streaming import ingest as SI
from callstats.streaming.facts import DayFacts
from tests.rows import frame, queue_call, ts


def test_nightly_job_writes_report_and_series(spark, small_dir):
    out = tempfile.mkdtemp(prefix="callstats-nightly-")
    paths = PD.run_nightly_job(spark, small_dir, out, as_of="2026-01-01", first_day="2025-12-01")
    lines = [ln for f in sorted(glob.glob(os.path.join(paths["report"], "part-*"))) for ln in open(f)]
    assert len(lines) == 31 == paths["rows"]
    days = [ln.split(",")[0] for ln in lines]
    assert days == sorted(days, reverse=True) and days[0] == "2025-12-31"
    assert all(len(ln.rstrip("\n").split(",")) == 7 for ln in lines)
    series = {}
    for folder in glob.glob(os.path.join(paths["series"], "series=*")):
        text = "".join(open(f).read() for f in glob.glob(os.path.join(folder, "part-*")))
        series[folder.rsplit("=", 1)[1]] = json.loads(text)
    assert set(series) == {"incoming", "outgoing", "cancelled"}
    first_ms = int(dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc).timestamp() * 1000) - 3 * 3600 * 1000
    for pairs in series.values():
        assert len(pairs) == 31 and pairs[0][0] == first_ms
        assert [p[0] for p in pairs] == sorted(p[0] for p in pairs)
    report = {ln.split(",")[0]: ln.rstrip("\n").split(",") for ln in lines}
    for ms, n in series["incoming"]:
        day = dt.datetime.fromtimestamp((ms + 3 * 3600 * 1000) / 1000, dt.timezone.utc).date().isoformat()
        assert int(report[day][1]) == n
    again = PD.run_nightly_job(spark, small_dir, out, as_of="2026-01-01", first_day="2025-12-01")
    assert store.latest_version(spark, f"{out}/report") == again["report"]
    assert spark.read.csv(again["report"]).collect() == spark.read.csv(paths["report"]).collect()


def test_month_end_job_replaces_only_its_dates(spark, mid_dir):
    out = tempfile.mkdtemp(prefix="callstats-month-end-")
    first = M.run_month_end_job(spark, mid_dir, out, ["2026-01-31", "2026-02-28"])
    assert [s["snapshot_date"] for s in first["summaries"]] == [dt.date(2026, 1, 31), dt.date(2026, 2, 28)]
    before = {r.snapshot_date: r for r in M.stored_summaries(spark, out).collect()}
    M.run_month_end_job(spark, mid_dir, out, ["2026-02-28", "2026-03-31"])
    after = {r.snapshot_date: r for r in M.stored_summaries(spark, out).collect()}
    assert set(after) == {dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31)}
    assert after[dt.date(2026, 1, 31)] == before[dt.date(2026, 1, 31)]
    snaps = M.stored_snapshots(spark, out)
    assert snaps.count() == snaps.select("snapshot_date", "UserID").distinct().count()
    per_date = {r.snapshot_date: r["count"] for r in snaps.groupBy("snapshot_date").count().collect()}
    assert per_date == {d: after[d].nonzero_rows for d in after}
    folders = glob.glob(os.path.join(out, "snapshots", "v*", "_part=*"))
    assert any(f.endswith("_part=2026-03-31") for f in folders)


def _write(spark, rows, folder, name="queue_calls"):
    frame(spark, name, rows).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_stream_survives_restart_and_late_copies(spark):
    base = tempfile.mkdtemp(prefix="callstats-ingest-")
    feed, table, ckpt = f"{base}/feed", f"{base}/table", f"{base}/ckpt"
    rows = [queue_call(i, ts(10, 4 + i)) for i in range(1, 7)]
    _write(spark, rows[:3], feed)
    _write(spark, rows[3:5], feed)
    SI.start_ingest_stream(spark, "queue_calls", feed, table, ckpt).awaitTermination()
    assert SI.read_ingested(spark, "queue_calls", table).count() == 5
    # After the stop: the last row arrives, with late copies of rows 1 and 4.
    _write(spark, [rows[5], rows[0], rows[3]], feed)
    SI.start_ingest_stream(spark, "queue_calls", feed, table, ckpt).awaitTermination()
    stored = SI.read_ingested(spark, "queue_calls", table)
    assert sorted(r.id for r in stored.collect()) == [1, 2, 3, 4, 5, 6]
    files = spark.read.parquet(table)
    assert files.count() == 6
    # A new session without a lasting catalog finds the stored days again.
    spark.sql(f"DROP TABLE {SI.ingest_store(spark, 'queue_calls', table).name}")
    assert SI.read_ingested(spark, "queue_calls", table).count() == 6
    assert {r.day for r in stored.collect()} == {dt.date(2026, 1, 10)}


def test_compaction_keeps_every_row_once_and_the_load_goes_on(spark, tmp_path):
    table = f"{tmp_path}/table"
    rows = [queue_call(i, ts(10 + i % 3, 12), servicing=None if i == 4 else 1000 * i) for i in range(1, 13)]
    load = lambda part: SI.ingest_batch(spark, "queue_calls", frame(spark, "queue_calls", part), table, check_files=False)
    for at in range(0, 12, 3):
        load(rows[at:at + 3])
    before = sorted(SI.read_ingested(spark, "queue_calls", table).collect())
    stored = SI.ingest_store(spark, "queue_calls", table)
    with pytest.raises(ValueError, match="outlasts"):
        stored.compact()
    # A merge that was stopped before it switched a day changes nothing.
    stored.read().write.partitionBy("day").parquet(f"{table}-merged/stopped")
    assert sorted(SI.read_ingested(spark, "queue_calls", table).collect()) == before
    found = {r.day.day: r[1:] for r in SI.compact_ingested(spark, "queue_calls", table, session_only=True).collect()}
    assert found == {10: (4, 30_000, 4, 1), 11: (4, 18_000, 4, 1), 12: (4, 26_000, 4, 1)}
    assert sorted(SI.read_ingested(spark, "queue_calls", table).collect()) == before
    assert stored.compact(session_only=True) == []
    # Old rows that come again add nothing; a new one is stored, and only its day is merged again.
    load([rows[0], rows[5], queue_call(13, ts(11, 13))])
    assert sorted(r.id for r in stored.read().collect()) == list(range(1, 14))
    replaced = stored.compact(session_only=True)
    assert [path.rsplit("/", 1)[1] for path in replaced] == ["day=2026-01-11"]
    assert sorted(r.id for r in stored.read().collect()) == list(range(1, 14))
    # Large days keep several files, never more than before.
    load([queue_call(i, ts(20, 9)) for i in range(20, 40)])
    load([queue_call(i, ts(20, 9)) for i in range(40, 60)])
    stored.compact(target_bytes=10, session_only=True)
    assert stored.files().filter("day = date'2026-01-20'").count() <= 2
    assert stored.read([dt.date(2026, 1, 20)]).count() == 40


def test_data_files_are_told_without_reading_rows(spark, tmp_path):
    stored = SI.ingest_store(spark, "queue_calls", f"{tmp_path}/a table")
    assert stored.files().count() == 0
    for i in (1, 3):
        rows = frame(spark, "queue_calls", [queue_call(i, ts(10, 12)), queue_call(i + 1, ts(10 + i, 12))])
        stored.append_new(rows.withColumn("day", F.to_date("time_start")))

    def found():
        opened = stored.read().select("day", "_metadata.file_path", "_metadata.file_size").distinct().collect()
        assert sorted(map(tuple, stored.files().collect())) == sorted(map(tuple, opened))
        return len(opened)

    assert found() == 4
    stored.compact(session_only=True)
    assert found() == 3
    assert "Scan parquet" not in stored.files()._jdf.queryExecution().executedPlan().toString()


def test_a_batch_is_kept_in_memory_once(spark, tmp_path):
    stored = SI.ingest_store(spark, "queue_calls", f"{tmp_path}/table")
    batch = lambda ids: frame(spark, "queue_calls", [queue_call(i, ts(10, 12)) for i in ids]).withColumn("day", F.to_date("time_start"))
    assert len(stored.append_new(batch([1, 2, 2]))) == 1
    new = stored.fresh(batch([2, 3, 3]))
    assert new._jdf.queryExecution().executedPlan().toString().count("InMemoryRelation") == 1
    assert [r.id for r in new.collect()] == [3]
    new.unpersist()


def test_a_batch_is_checked_against_the_stored_ids_of_its_ranges(spark, tmp_path):
    stored = DayFacts(spark, f"{tmp_path}/table", SI.stored_schema("queue_calls"), block=10)
    batch = lambda ids: frame(spark, "queue_calls", [queue_call(i, ts(10 + i % 2, 12)) for i in ids]).withColumn("day", F.to_date("time_start"))
    stored.append_new(batch([1, 5, 12, 35]))
    # A late row of a stored day has a new id, so the old ids of that day are not looked up.
    late = stored.fresh(batch([907]))
    assert "GreaterThanOrEqual(id,907), LessThanOrEqual(id,907)" in late._jdf.queryExecution().executedPlan().toString()
    assert late.count() == 1
    late.unpersist()
    assert len(stored.append_new(batch([36, 5, 13, 35, 7, 12]))) == 2
    assert stored.append_new(batch([36, 1, 7])) == [] == stored.append_new(batch([]))
    assert sorted(r.id for r in stored.read().collect()) == [1, 5, 7, 12, 13, 35, 36]


def test_a_batch_tells_its_files_and_ranges_together(spark, tmp_path):
    _write(spark, [queue_call(1, ts(10, 12)), queue_call(9, ts(10, 13))], f"{tmp_path}/feed")
    _write(spark, [queue_call(4, ts(11, 12))], f"{tmp_path}/feed")
    rows = spark.read.parquet(f"{tmp_path}/feed").withColumn("day", F.to_date("time_start"))
    ranges, files = SI.ingest_store(spark, "queue_calls", f"{tmp_path}/table").extent(rows, F.col("_metadata.file_path"))
    assert sorted((r.day.day, r.lo, r.hi) for r in ranges) == [(10, 1, 9), (11, 4, 4)]
    assert sorted(files) == sorted(r[0] for r in rows.select("_metadata.file_path").distinct().collect())


def test_ingest_rejects_a_file_with_another_schema(spark):
    base = tempfile.mkdtemp(prefix="callstats-ingest-bad-")
    feed = f"{base}/feed"
    # A made-up file that lacks most queue-call columns.
    spark.createDataFrame([(1, "x")], "id long, call_history_id string").write.parquet(feed)
    query = SI.start_ingest_stream(spark, "queue_calls", feed, f"{base}/table", f"{base}/ckpt")
    with pytest.raises(Exception, match="schema differs"):
        query.awaitTermination()


def test_site_pages_and_export(spark, mid_dir):
    from callstats.plans import site
    home = site.home_page(spark, mid_dir)
    assert home["operators"].count() > 0 and home["weekdays"].count() > 0
    charts = site.charts_page(spark, mid_dir)
    assert charts["operator_lists"].first().operators
    lost = site.lost_calls_page(spark, mid_dir, "999999").collect()
    assert lost and lost[0].page == lost[0].pages
    regs = site.registrations_page(spark, mid_dir, "1", as_of="2026-05-20")
    total, shown = regs["total"].first().n, regs["page"].collect()
    assert 0 < len(shown) <= 8 and shown[0].pages == -(-total // 8)
    assert site.ip_page(spark, mid_dir, " 300.1.1.1 ").first().ip_num is None
    out = tempfile.mkdtemp(prefix="callstats-export-")
    path = site.run_first_deposit_export(spark, mid_dir, out)
    back = spark.read.option("header", "true").csv(path)
    assert back.columns[0] == "ID" and back.count() > 0


def test_each_month_end_is_one_file_of_three_columns(spark, small_dir):
    out = tempfile.mkdtemp(prefix="callstats-files-")
    M.run_month_end_job(spark, small_dir, out)
    folders = glob.glob(os.path.join(out, "snapshots", "v*", "_part=*"))
    assert len(folders) > 1
    for folder in folders:
        files = glob.glob(os.path.join(folder, "part-*"))
        assert len(files) == 1
        assert {len(line.split(",")) for line in open(files[0])} == {3}
