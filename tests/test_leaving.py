"""Customers about to leave: who is listed, what is learned from, and how well it foretells."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql import functions as F

from callstats.operators import leaving
from callstats.plans import leaving as plan
from callstats.sources.tables import Tables
from tests.conftest import data_root
from tests.rows import frame

AS_OF = dt.datetime(2026, 5, 1)


class Given(Tables):
    """Tables with other transactions."""

    def __init__(self, spark, rows):
        super().__init__(spark, "")
        self.rows = rows

    def read(self, name):
        return self.rows


def moved(spark, *rows):
    return frame(spark, "user_transactions", [
        {"id": i, "UserID": user, "DateCreated": AS_OF - dt.timedelta(**ago), "BeforeBalance": 0, "Amount": 1, "TypeID": 1}
        for i, (user, ago) in enumerate(rows)])


def test_who_is_active(spark):
    rows = moved(spark, (1, {"days": 90}), (2, {"days": 90, "seconds": 1}), (3, {"days": 0}), (4, {"seconds": 1}),
                 (4, {"days": 200}), (5, {"days": -3}))
    found = leaving.figures(leaving.activity(rows, AS_OF), F.array(F.lit(0))).collect()
    assert {r["UserID"]: r["last_transaction_at"] for r in found} == {
        1: AS_OF - dt.timedelta(days=90), 4: AS_OF - dt.timedelta(seconds=1)}


def test_examples_tell_who_stopped(spark):
    rows = moved(spark, (1, {"days": 31}), (1, {"days": 30}), (2, {"days": 40}), (3, {"days": 30, "seconds": 1}), (3, {"seconds": 1}))
    found = leaving.figures(leaving.activity(rows, AS_OF), F.array(F.lit(1))).collect()
    assert {r["UserID"]: r["stopped"] for r in found} == {1: 0.0, 2: 1.0, 3: 0.0}


def test_tables_without_earlier_months(spark):
    assert plan.customers_about_to_leave(spark, Given(spark, moved(spark))).count() == 0
    found = plan.customers_about_to_leave(spark, Given(spark, moved(spark, (1, {"days": 1})))).collect()
    assert [(r["UserID"], r["risk"]) for r in found] == [(1, 0.5)]


def test_risks_in_a_session_that_observed_a_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get["rows"] == 3
    people = spark.createDataFrame([([0.0], 1.0), ([0.0], 1.0), ([1.0], 0.0), ([1.0], 1.0), ([2.0], 0.0), ([2.0], 0.0)],
                                   "moved array<double>, stopped double").withColumn("features", array_to_vector("moved"))
    risks = dict(leaving.with_risk(people, people).select(F.col("moved")[0], "risk").distinct().collect())
    assert 0 < risks[2.0] < risks[1.0] < risks[0.0] < 1
    # Where all fared alike, the risk is certain.
    for label in (0.0, 1.0):
        alike = people.withColumn("stopped", F.lit(label))
        assert {r["risk"] for r in leaving.with_risk(alike, people).collect()} == {label}


def test_risks_hold_and_come_from_earlier_rows_alone(spark, tmp_path):
    path = os.path.join(data_root(), "sf0.01")
    table = Tables(spark, path).user_transactions
    measured = plan.run_customers_about_to_leave(spark, path, str(tmp_path))
    assert measured["squared_error"] < measured["base_error"] and measured["ranked"] > 0.6
    found = plan.store.read_current(spark, f"{tmp_path}/customers_about_to_leave")
    after = table.filter((F.col("DateCreated") >= F.lit(AS_OF).cast("timestamp_ntz"))
                         & (F.col("DateCreated") < F.lit(AS_OF + dt.timedelta(days=30)).cast("timestamp_ntz")))
    real = found.join(after.select("UserID").distinct().withColumn("came", F.lit(1)), "UserID", "left")
    real = leaving.measures(real.withColumn("stopped", F.col("came").isNull().cast("double")))
    assert real["customers"] >= 400
    assert real["squared_error"] <= 0.95 * real["base_error"] and real["ranked"] >= 0.68

    earlier = table.filter(F.col("DateCreated") < F.lit(AS_OF).cast("timestamp_ntz"))
    again = plan.customers_about_to_leave(spark, Given(spark, earlier))
    risks = {r["UserID"]: r["risk"] for r in again.collect()}
    assert risks == pytest.approx({r["UserID"]: r["risk"] for r in found.collect()}, abs=1e-9)
