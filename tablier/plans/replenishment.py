"""What each restaurant must order or prepare for the coming four weeks.

Use is counted in periods of 28 days back from a cut-off day. How much the
last period, the last three and the last six tell about the next one is learned
from earlier cut-offs by a linear regression over all products, so nothing after
the cut-off is looked at. All that is held is one row per product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablier.schemas import QTY
from tablier.session import checkpoint_dir

PERIOD = 28

# Periods whose mean use is a feature.
SPANS = (1, 3, 6)

KEY = ["department", "product_num"]


def product_history(postings: DataFrame, cutoff: dt.date, periods: int) -> DataFrame:
    """Per product used before ``cutoff``: stock on hand and the use of each period, latest first."""
    moves = postings.where(F.col("oper_day") < F.lit(cutoff)).select("move_id", *KEY, "oper_day", "turnover").dropDuplicates(["move_id"])
    back = F.floor((F.datediff(F.lit(cutoff), "oper_day") - 1) / PERIOD)
    use = F.when(F.col("turnover") < 0, -F.col("turnover"))
    in_period = [F.coalesce(F.sum(F.when(back == k, use)), F.lit(0)).cast("double") for k in range(periods)]
    return moves.groupBy(*KEY).agg(
        F.sum(F.coalesce("turnover", F.lit(0))).cast(QTY).alias("on_hand"), F.array(*in_period).alias("use"), F.sum(use).alias("ever")
    ).where("ever > 0").drop("ever")


def replenishment_plan(postings: DataFrame, cutoff: dt.date = dt.date(2025, 12, 1), past: int = 4) -> DataFrame:
    """Predicted use in the 28 days from ``cutoff``, stock on hand and what is missing, per product.

    Learned from the ``past`` periods before the cut-off. A negative stock
    counts as none. Without any use in these periods the last one is repeated.
    """
    checkpoint_dir(postings.sparkSession)
    # Written once for the passes of the fit, and never reused by a later run.
    products = product_history(postings, cutoff, past + max(SPANS)).checkpoint()
    mean = lambda start, n: F.aggregate(F.slice("use", start + 1, n), F.lit(0.0), lambda total, value: total + value) / n
    features = lambda start: [mean(start, n).alias(f"mean_{n}") for n in SPANS]
    names = [f"mean_{n}" for n in SPANS]
    known = products.select(F.explode(F.array(*[
        F.struct(*features(F.lit(k)), F.get("use", F.lit(k - 1)).alias("next")) for k in range(1, past + 1)
    ])).alias("row")).select("row.*").where(" + ".join(names) + " > 0")
    now = VectorAssembler(inputCols=names, outputCol="features").transform(products.select(*KEY, "on_hand", *features(F.lit(0))))
    if known.where("next > 0").isEmpty():
        predicted = now.withColumn("prediction", F.col("mean_1"))
    else:
        fit = LinearRegression(labelCol="next", fitIntercept=False, regParam=1e-3, solver="normal")
        predicted = fit.fit(VectorAssembler(inputCols=names, outputCol="features").transform(known)).transform(now)
    use = F.greatest("prediction", F.lit(0.0))
    missing = F.greatest(use - F.greatest(F.col("on_hand").cast("double"), F.lit(0.0)), F.lit(0.0))
    return predicted.select(*KEY, use.alias("predicted_use"), "on_hand", missing.alias("to_order"))
