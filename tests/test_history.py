"""The account history: what each copy ends and begins, repeated loads, and loads that fail."""

from __future__ import annotations

import datetime as dt

import pytest

from callstats.plans.history import History
from callstats.sources import store

FIELDS = "ID long, UserName string, StatusID int"
DAYS = [dt.date(2026, m, 1) for m in (1, 2, 3, 4)]


def copy(spark, *rows):
    return spark.createDataFrame(rows, FIELDS)


def rows_of(history):
    return sorted(((r["ID"], r["UserName"], r["StatusID"], r["valid_from"].month, r["valid_to"] and r["valid_to"].month)
                   for r in history.read().collect()), key=lambda r: (r[0], r[3]))


@pytest.fixture
def history(spark, tmp_path):
    return History(spark, str(tmp_path), copy(spark).schema)


def test_rows_end_and_begin_with_the_copies(spark, history):
    history.load(copy(spark, (1, "ann", 1), (2, None, 1), (3, "cy", 2)), DAYS[0])
    history.load(copy(spark, (1, "ann", 2), (2, None, 1)), DAYS[1])
    history.load(copy(spark, (1, "Ann", 2), (2, None, 1), (3, "cy", 2), (4, "di", 1)), DAYS[2])
    want = [(1, "ann", 1, 1, 2), (1, "ann", 2, 2, 3), (1, "Ann", 2, 3, None), (2, None, 1, 1, None),
            (3, "cy", 2, 1, 2), (3, "cy", 2, 3, None), (4, "di", 1, 3, None)]
    assert rows_of(history) == want
    history.load(copy(spark, (1, "Ann", 2), (2, None, 1), (3, "cy", 2), (4, "di", 1)), DAYS[2])
    assert rows_of(history) == want


def test_the_latest_copy_can_be_corrected_but_no_older_one(spark, history):
    history.load(copy(spark, (1, "ann", 1)), DAYS[0])
    history.load(copy(spark, (1, "ann", 9)), DAYS[1])
    history.load(copy(spark, (1, "ann", 1)), DAYS[1])
    assert rows_of(history) == [(1, "ann", 1, 1, None)]
    with pytest.raises(ValueError, match="in order"):
        history.load(copy(spark, (1, "ann", 1)), DAYS[0])


def test_a_copy_with_a_repeated_id_changes_nothing(spark, history):
    history.load(copy(spark, (1, "ann", 1)), DAYS[0])
    with pytest.raises(Exception, match="ID occurs twice in a copy: 7"):
        history.load(copy(spark, (7, "bo", 1), (7, "bo", 1)), DAYS[1])
    assert rows_of(history) == [(1, "ann", 1, 1, None)]
    history.load(copy(spark, (7, "bo", 1)), DAYS[1])
    assert rows_of(history) == [(1, "ann", 1, 1, 2), (7, "bo", 1, 2, None)]


def test_empty_copies(spark, history):
    history.load(copy(spark), DAYS[0])
    assert rows_of(history) == []
    history.load(copy(spark, (1, "ann", 1)), DAYS[1])
    history.load(copy(spark), DAYS[2])
    assert rows_of(history) == [(1, "ann", 1, 2, 3)]


def test_a_merge_does_not_write_earlier_ends_again(spark, history, tmp_path):
    for day, status in zip(DAYS, (1, 2, 3, 4)):
        history.load(copy(spark, (1, "ann", status)), day)
    newest = store.latest_version(spark, str(tmp_path))
    assert spark.read.parquet(newest).count() == 2
    assert len(rows_of(history)) == 4
