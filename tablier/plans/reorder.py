"""Predicting which customers order again in the coming month.

A logistic regression learns from the months before: for each past month,
what was known of a phone when the month began, and whether it then ordered.
The same features as of the cut-off day give each phone's probability. One row
per phone and month is all that is held; single orders are summed up before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablier.plans.customers import phone_lines
from tablier.session import checkpoint_dir

# Days back from the start of a month in which orders are counted.
SPANS = (30, 90, 365)

FEATURES = [*(f"orders_{days}" for days in SPANS), "orders", "days_since_last", "days_since_first"]


def month_starts(cutoff: dt.date, months: int) -> list[dt.date]:
    """The cut-off day and the same day of the months before it, latest first."""
    counts = [cutoff.year * 12 + cutoff.month - 1 - k for k in range(months + 1)]
    return [dt.date(n // 12, n % 12 + 1, cutoff.day) for n in counts]


def histories(lines: DataFrame, starts: list[dt.date]) -> DataFrame:
    """What is known of each phone at the start of each month: ``phone, start``, features, ``label``.

    ``label`` is 1 if the phone ordered in the month from ``start`` on. Lines
    from the latest start on are not read.
    """
    lines = phone_lines(lines, None).where(F.col("open_date") < F.lit(max(starts)))
    orders = lines.groupBy("phone", "order_id").agg(F.min("open_date").alias("day"))
    days = orders.groupBy("phone", "day").agg(F.count(F.lit(1)).alias("n"))
    at = days.select("*", F.explode(F.array(*map(F.lit, starts))).alias("start")).withColumn("age", F.datediff("start", "day"))
    known = lambda least, value: F.when((F.col("age") > 0) & least, F.log1p(value))
    total = lambda least: F.log1p(F.coalesce(F.sum(F.when((F.col("age") > 0) & least, F.col("n"))), F.lit(0)))
    always = F.lit(True)
    return at.groupBy("phone", "start").agg(
        *[total(F.col("age") <= days).alias(f"orders_{days}") for days in SPANS], total(always).alias("orders"),
        F.min(known(always, F.col("age"))).alias("days_since_last"), F.max(known(always, F.col("age"))).alias("days_since_first"),
        F.max(((F.col("age") <= 0) & (F.col("day") < F.add_months("start", 1))).cast("int")).alias("label"),
    ).where("days_since_last IS NOT NULL")


def reorder_probability(lines: DataFrame, cutoff: dt.date = dt.date(2025, 12, 1), months: int = 3) -> DataFrame:
    """``phone, reorder_probability`` of every phone with an order before ``cutoff``.

    Learned from the ``months`` months before it. Without phones known at the
    start of one of these, every probability is one half.
    """
    checkpoint_dir(lines.sparkSession)
    # Written once for the many passes of the fit, and never reused by a later run.
    rows = histories(lines, month_starts(cutoff, months)).checkpoint()
    past, now = rows.where(F.col("start") < F.lit(cutoff)), rows.where(F.col("start") == F.lit(cutoff))
    if past.isEmpty():
        return now.select("phone", F.lit(0.5).alias("reorder_probability"))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(maxIter=50, tol=1e-6, regParam=1e-4)]).fit(past)
    return model.transform(now).select("phone", vector_to_array("probability")[1].cast("double").alias("reorder_probability"))
