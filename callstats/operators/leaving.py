"""How likely each active customer is to stop moving money, learned from earlier months.

Time is cut into slices of ten days, counted back from a day. One pass over the
transactions counts each customer's movements per slice; every later step works
on those counts. A customer as seen at the start of an earlier month, with what
the month then brought, is one example to learn from.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callstats.functions.clock import epoch_seconds, ts_lit

SLICE_DAYS = 10
#: Slices of a month, of the time in which a customer must have been active, and of that looked at.
MONTH, ACTIVE, SEEN = 3, 9, 18
#: Earlier months to learn from.
MONTHS = 3


def activity(transactions: DataFrame, as_of, months: int = MONTHS + 1) -> DataFrame:
    """Per user: last_transaction_at and the counts per slice before ``as_of``; later rows are not read."""
    days = SLICE_DAYS * (months * MONTH + SEEN)
    end = ts_lit(as_of)
    rows = transactions.filter((F.col("DateCreated") < end)
                               & (F.col("DateCreated") >= end - F.expr(f"interval {days} days")))
    # A row exactly at the end of a slice belongs to the later one.
    slice_no = F.floor((epoch_seconds(end) - epoch_seconds("DateCreated") - 1) / (SLICE_DAYS * 86400)).cast("int")
    counts = rows.groupBy("UserID", slice_no.alias("slice")).agg(
        F.count("*").alias("n"), F.max("DateCreated").alias("last"))
    return counts.groupBy("UserID").agg(F.max("last").alias("last_transaction_at"),
                                        F.collect_list(F.struct("slice", "n")).alias("slices"))


def figures(users: DataFrame, months_back: Column) -> DataFrame:
    """Customers active as of the start of each month in ``months_back`` (an array), with their figures then.

    ``features`` are the logarithms of movements per slice, of active slices and
    of active months; ``stopped`` tells whether the month after had no movement.
    """
    at = F.col("month") * MONTH
    seen = F.filter("slices", lambda s: (s["slice"] >= at) & (s["slice"] < at + SEEN))
    recent = F.filter("seen", lambda s: s["slice"] < at + ACTIVE)
    moved = F.aggregate("recent", F.lit(0).cast("bigint"), lambda n, s: n + s["n"])
    known = F.least(F.array_max(F.transform("seen", lambda s: s["slice"])) - at + 1, F.lit(ACTIVE))
    active_months = F.size(F.array_distinct(F.transform("seen", lambda s: F.floor((s["slice"] - at) / MONTH))))
    came_back = F.exists("slices", lambda s: (s["slice"] >= at - MONTH) & (s["slice"] < at))
    rows = (users.withColumn("month", F.explode(months_back)).withColumn("seen", seen)
            .withColumn("recent", recent).filter("size(recent) > 0"))
    features = F.array(F.log((moved + 0.5) / known), F.log1p(F.size("recent")), F.log1p(active_months))
    return rows.select("UserID", "last_transaction_at", "month", array_to_vector(features).alias("features"),
                       (~came_back).cast("double").alias("stopped"))


def with_risk(examples: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``risk``, the probability learned from ``examples``; a half where there are none."""
    if examples.isEmpty():
        return rows.withColumn("risk", F.lit(0.5))
    model = LogisticRegression(labelCol="stopped", regParam=1e-3, maxIter=50).fit(examples)
    # A fitted model holds its session, which tasks cannot receive once it has observed a query; they get the weights alone.
    figure = vector_to_array("features")
    margin = sum(figure[i] * float(w) for i, w in enumerate(model.coefficients)) + F.lit(model.intercept)
    return rows.withColumn("risk", 1 / (1 + F.exp(-margin)))


def measures(found: DataFrame) -> dict[str, float | None]:
    """How well ``risk`` told who ``stopped``.

    ``squared_error`` is its mean, ``base_error`` that of the share who stopped,
    and ``ranked`` the share of pairs of one who stopped and one who did not in
    which the first has the higher risk. All are null without customers.
    """
    row = found.agg(F.count("*").alias("customers"), F.avg(F.pow(F.col("risk") - F.col("stopped"), 2)).alias("squared_error"),
                    F.avg("stopped").alias("share")).first()
    both = row["share"] is not None and 0 < row["share"] < 1
    ranked = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="stopped", numBins=0).evaluate(found) if both else None
    return {"customers": row["customers"], "squared_error": row["squared_error"],
            "base_error": None if row["share"] is None else row["share"] * (1 - row["share"]), "ranked": ranked}
