"""The streams of latest balances and daily figures over feeds of made-up rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from callstats.streaming import daily, reports
from tests.rows import attempt, frame, leg_tables, queue_call, ts


def move(i, user, day, balance):
    return {"id": i, "UserID": user, "DateCreated": ts(day), "BeforeBalance": balance, "Amount": 1, "TypeID": 1}


def test_a_batch_writes_only_its_users(spark, tmp_path):
    feed, root = f"{tmp_path}/feed", f"{tmp_path}/table"

    def arrive(*rows):
        frame(spark, "user_transactions", rows).coalesce(1).write.mode("append").parquet(feed)
        reports.start_latest_balance_stream(spark, feed, root, f"{tmp_path}/checkpoint").awaitTermination(120)
        return {r["UserID"]: r["balance"] for r in reports.read_latest_balances(spark, root).collect()}

    assert reports.read_latest_balances(spark, root).count() == 0
    assert arrive(*[move(u, u, 5, 100 * u) for u in range(1, 51)], move(99, 60, 5, None)) == {u: Decimal(u) for u in range(1, 51)}
    assert arrive(move(100, 7, 6, 300))[7] == 3
    newest = spark.read.parquet(f"{root}/changes").groupBy("part").count().orderBy("part").collect()
    assert newest[-1]["count"] == 1
    reports.merge_changes(spark, root)
    # A late row changes nothing; of two at one time the larger id counts.
    assert arrive(move(101, 7, 4, 900), move(102, 8, 5, 500))[7] == 3
    assert arrive(move(3, 8, 5, 700))[8] == 5
    reports.merge_changes(spark, root)
    found = {r["UserID"]: r["balance"] for r in reports.read_latest_balances(spark, root).collect()}
    assert len(found) == 50 and (found[7], found[8], found[50]) == (3, 5, 50)


def test_daily_figures_count_copies_once(spark, tmp_path):
    segments, participants, party = leg_tables(spark, [(i, ts(10, 9 + i), ts(10, 9 + i, 1), f"+{i}") for i in range(1, 7)])
    # A leg without a source, one to an extension, one that is transferred, and rows that come twice.
    odd = segments.filter("id = 1")
    segments = (segments.union(odd.withColumns({"id": F.lit(7).cast("long"), "src_part_id": F.lit(None).cast("long")}))
                .union(odd.withColumns({"id": F.lit(8).cast("long"), "dst_part_id": F.lit(1).cast("long")}))
                .union(odd.withColumns({"id": F.lit(9).cast("long"), "action_id": F.lit(2)})).union(odd))
    participants, party = participants.union(participants.filter("id = 100")), party.union(party.filter("id = 10"))
    facts = {"queue_calls": frame(spark, "queue_calls", [queue_call(i, ts(10, 9 + i)) for i in (1, 2, 2)]),
             "agent_attempts": frame(spark, "agent_attempts", [attempt(1, ts(11, 9), ts(11, 9, 1))]),
             "call_segments": segments}
    feeds = {name: f"{tmp_path}/{name}" for name in facts}

    def arrive(condition):
        for name, rows in facts.items():
            rows.filter(condition).coalesce(1).write.mode("append").parquet(feeds[name])
        daily.start_daily_stream(spark, feeds, participants, party, f"{tmp_path}/state", f"{tmp_path}/checkpoint").awaitTermination(120)
        return {r["day"].day: (r["in_calls"], r["out_calls"], r["missed_calls"])
                for r in daily.DailyFigures(spark, f"{tmp_path}/state").figures().collect()}

    assert arrive("id <= 3") == {10: (2, 3, 0), 11: (0, 0, 1)}
    assert arrive("id <= 9") == {10: (2, 6, 0), 11: (0, 0, 1)}
