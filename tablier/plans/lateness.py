"""Predicting whether a courier delivery will arrive after its promised time.

Only facts known when the order is opened are used: restaurant, weekday and
hour of opening, promised minutes, region, order source, and the customer's
earlier deliveries. A logistic regression is fitted with Spark ML (training
is a distributed tree aggregation over the examples) and scores later rows
with a calibrated probability.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablier.functions.cleaning import minutes_between, phone_digits
from tablier.schemas import DELIVERY_KEY
from tablier.session import checkpoint_dir

CATEGORIES = ["department", "delivery_region", "delivery_source_key", "weekday", "hour"]
NUMBERS = ["promised_minutes", "promised_short", "prior_deliveries", "prior_late_share"]


def examples(deliveries: DataFrame) -> DataFrame:
    """Deliveries with an actual and a promised time, their features and label.

    The customer history counts the phone's deliveries on earlier days and
    the share of them that was late. It is built from one row per phone and
    day, so a phone on a large share of orders never needs its deliveries in
    one window partition.
    """
    d = deliveries.where(F.col("delivery_actual_time").isNotNull() & F.col("delivery_expected_time").isNotNull())
    d = d.select(
        *DELIVERY_KEY, "open_date",
        F.coalesce(F.nullif(F.col("department"), F.lit("")), F.lit("(none)")).alias("department_f"),
        F.coalesce(F.nullif(F.col("delivery_region"), F.lit("")), F.lit("(none)")).alias("delivery_region"),
        F.coalesce(F.nullif(F.col("delivery_source_key"), F.lit("")), F.lit("(none)")).alias("delivery_source_key"),
        F.coalesce(F.dayofweek("open_time"), F.lit(0)).cast("string").alias("weekday"),
        F.coalesce(F.hour("open_time"), F.lit(0)).cast("string").alias("hour"),
        F.coalesce(minutes_between("delivery_expected_time", "open_time"), F.lit(0.0)).alias("promised_minutes"),
        phone_digits("delivery_phone").alias("phone"),
        (F.col("delivery_actual_time") > F.col("delivery_expected_time")).cast("double").alias("label"),
    )
    d = d.withColumn("promised_short", (F.col("promised_minutes") < 60).cast("double"))
    per_day = d.where(F.col("phone").isNotNull()).groupBy("phone", "open_date").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("label").alias("__late")
    )
    w = Window.partitionBy("phone").orderBy("open_date").rowsBetween(Window.unboundedPreceding, -1)
    history = per_day.select(
        "phone", "open_date",
        F.coalesce(F.sum("__n").over(w), F.lit(0)).cast("double").alias("prior_deliveries"),
        F.coalesce(F.sum("__late").over(w), F.lit(0.0)).alias("__prior_late"),
    )
    out = d.join(history, ["phone", "open_date"], "left").select(
        "*",
        F.coalesce(F.col("prior_deliveries"), F.lit(0.0)).alias("__pd"),
    )
    share = F.when(F.col("__pd") > 0, F.col("__prior_late") / F.col("__pd")).otherwise(F.lit(-1.0))
    return out.select(
        *DELIVERY_KEY, "open_date", F.col("department_f"), "delivery_region", "delivery_source_key", "weekday", "hour",
        "promised_minutes", "promised_short", F.col("__pd").alias("prior_deliveries"), share.alias("prior_late_share"), "label",
    ).withColumnRenamed("department_f", "department_feature")


def _pipeline() -> Pipeline:
    cats = ["department_feature", *CATEGORIES[1:]]
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in cats] + NUMBERS, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, tol=1e-5, regParam=0.001)
    return Pipeline(stages=[*idx, enc, vec, lr])


def late_delivery_model(deliveries: DataFrame, split: dt.date = dt.date(2025, 11, 1)) -> DataFrame:
    """Fit on deliveries opened before ``split``; score every one opened from it on."""
    ex = examples(deliveries)
    train = ex.where(F.col("open_date") < F.lit(split))
    score = ex.where(F.col("open_date") >= F.lit(split))
    # Written once for the many passes of the fit, and never reused by a later run.
    checkpoint_dir(train.sparkSession)
    model = _pipeline().fit(train.checkpoint())
    scored = model.transform(score)
    return scored.select(*DELIVERY_KEY, vector_to_array("probability")[1].cast("double").alias("late_probability"))
