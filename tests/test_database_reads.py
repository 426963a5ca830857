"""How table reads are split and limited for a database, without one: queries run on made-up DuckDB tables."""

from __future__ import annotations

import random

import duckdb
import pytest

from callstats.plans import loads
from callstats.sources import jdbc
from callstats.sources.tables import Tables
from tests.rows import frame, ts


def table_of(keys):
    con = duckdb.connect()
    con.execute("CREATE TABLE calls (id BIGINT)")
    con.executemany("INSERT INTO calls VALUES (?)", [(k,) for k in keys])
    return con


@pytest.mark.parametrize("keys", [
    range(1, 4001),
    # A few old keys, then a dense stretch far away.
    [*range(-50, 50), *range(10**12, 10**12 + 3900), None, None],
    [int(1.003 ** i) for i in range(4000)],
    [*[7] * 3000, *range(1000)],
])
def test_parts_follow_the_keys(keys):
    con, asked = table_of(keys), []

    def run(query):
        asked.append(con.execute(query).fetchall())
        return asked[-1]

    parts = jdbc.even_predicates(jdbc.key_cells(run, "calls", "id", 8), "id", 8)
    sizes = [con.execute(f"SELECT count(*) FROM calls WHERE {p}").fetchone()[0] for p in parts]
    assert sum(sizes) == len(list(keys)) and len(parts) <= 8
    hits = con.execute("SELECT " + " + ".join(f"coalesce(({p})::INT, 0)" for p in parts) + " AS n FROM calls GROUP BY n").fetchall()
    assert hits == [(1,)]
    commonest = max(keys.count(7), 1) if isinstance(keys, list) else 1
    assert max(sizes) <= 2 * len(list(keys)) / 8 + commonest
    assert max(map(len, asked)) <= jdbc.CELLS


def test_a_table_without_keys_is_one_part():
    assert jdbc.even_predicates(jdbc.key_cells(lambda query: [(None, None, 0)], "calls", "id", 8), "id", 8) == ["1 = 1"]


def test_a_database_is_asked_for_newer_rows_only():
    spec = jdbc.JdbcTable("SELECT id FROM usertransactions", "id", 1, 1000, 8)
    options = jdbc.jdbc_options("jdbc:mysql://db/core", jdbc.newer_than(spec, "id", 700), {})
    assert options["dbtable"] == "(SELECT * FROM (SELECT id FROM usertransactions) AS src WHERE id > 700) AS src"
    assert (options["lowerBound"], options["upperBound"]) == ("700", "1000")
    assert jdbc.newer_than(spec, "id", None) == spec


def moved(i):
    return {"id": i, "UserID": i % 7, "DateCreated": ts(1 + i % 20), "BeforeBalance": i, "Amount": 5, "TypeID": 1}


def test_loads_add_only_newer_rows(spark, tmp_path):
    class Source(Tables):
        ids: list[int] = []
        asked: list = []

        def read(self, name):
            return frame(spark, name, [moved(i) for i in self.ids])

        def newer(self, name, column, mark):
            self.asked.append(mark)
            return super().newer(name, column, mark)

    source = Source(spark, "")
    root = str(tmp_path)

    def load(*ids, overlap=0):
        source.ids = list(ids)
        found = loads.run_newer_rows_load(spark, source, "user_transactions", root, overlap=overlap)
        return sorted(r["id"] for r in found.collect())

    assert load() == []
    assert load(1, 2, 4) == [1, 2, 4]
    assert load(1, 2, 4, 6) == [1, 2, 4, 6]
    # Row 5 was committed after row 6.
    assert load(1, 2, 4, 5, 6, 7, overlap=3) == [1, 2, 4, 5, 6, 7]
    assert source.asked == [None, None, 4, 3]
    # A load that stopped after writing some rows and before setting its mark.
    frame(spark, "user_transactions", [moved(9)]).write.mode("append").parquet(f"{root}/user_transactions")
    rng = random.Random(1)
    assert load(*rng.sample([7, 8, 9, 10], 4)) == [1, 2, 4, 5, 6, 7, 8, 9, 10]
    assert load(7, 8, 9, 10) == [1, 2, 4, 5, 6, 7, 8, 9, 10] and source.asked[-1] == 10
