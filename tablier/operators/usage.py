"""Which production batch each stock issue was taken from, oldest batch first.

Quantities are laid end to end on one line per restaurant and product: batches
by production day, and what issues took in the order they were served. A
stretch of the line then names both its batch and its issue, so nothing is
paired and the work grows with the number of postings.

An issue finds stock only in batches made by its own day. With ``R`` received
and ``I`` asked for up to a day, what was served up to it is
``I + min(0, least R - I so far)``: a shortage is never made up later.

This is worked out per day first. Single postings are only laid out within
their day, so a product with a large share of all postings is spread over as
many groups as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablier.schemas import QTY

KEY = ["department", "product_num"]
DAY = [*KEY, "oper_day"]
LINE = "decimal(38,4)"


def _stretches(ends: DataFrame, key: list[str], *divisions: str) -> DataFrame:
    """Cut a line at every end of a part and name the part of each division that covers each stretch.

    ``ends`` has one row per part: where it ends (``upto``) and its name in the
    column of its division. A stretch beyond a division's last part has NULL there.
    """
    onwards = Window.partitionBy(*key).orderBy(F.col("upto").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.coalesce(F.lag("upto").over(Window.partitionBy(*key).orderBy(F.col("upto"))), F.lit(0))
    covering = [F.last(name, ignorenulls=True).over(onwards).alias(name) for name in divisions]
    return ends.select(*key, *covering, "upto", (F.col("upto") - before).cast(LINE).alias("qty")).where("qty > 0")


def _total(value: Column, key: list[str], order: str) -> Column:
    """Running total of ``value`` within ``key``."""
    so_far = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(so_far).cast(LINE)


def batch_usage(postings: DataFrame) -> DataFrame:
    """One row per issue and batch it took from, with ``used_qty``.

    The positive turnovers of a day are one batch, each negative posting is an
    issue; NULL and 0 do nothing. Issues are served by day, then ``move_id``.
    What an issue can't get from batches made by its day has a NULL
    ``production_day``. Copies of a posting count once.
    """
    moves = postings.select("move_id", *DAY, F.nullif("document", F.lit("")).alias("document"), "transaction_type", "turnover")
    moves = moves.where("turnover <> 0").dropDuplicates(["move_id"])
    daily = moves.groupBy(*DAY).agg(
        F.sum(F.greatest("turnover", F.lit(0))).alias("received"), F.sum(F.greatest(-F.col("turnover"), F.lit(0))).alias("asked")
    )
    totals = daily.select(*DAY, "received", _total(F.col("received"), KEY, "oper_day").alias("R"), _total(F.col("asked"), KEY, "oper_day").alias("I"))
    so_far = Window.partitionBy(*KEY).orderBy("oper_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    served = totals.select("*", (F.col("I") + F.least(F.lit(0), F.min(F.col("R") - F.col("I")).over(so_far))).cast(LINE).alias("served"))
    # Each day is the end of its batch, and of what its issues were served.
    ends = served.select(*KEY, F.inline(F.array(
        F.struct(F.col("R").alias("upto"), F.when(F.col("received") > 0, F.col("oper_day")).alias("production_day"), F.lit(None).cast("date").alias("oper_day")),
        F.struct(F.col("served").alias("upto"), F.lit(None).cast("date").alias("production_day"), F.col("oper_day").alias("oper_day")),
    )))
    # A day that was served nothing ends where the one before it does: the earliest has the stretch.
    ends = ends.groupBy(*KEY, "upto").agg(F.min("production_day").alias("production_day"), F.min("oper_day").alias("oper_day"))
    taken = _stretches(ends, KEY, "production_day", "oper_day").where("oper_day IS NOT NULL")
    supplied = taken.select(*DAY, "production_day", _total(F.col("qty"), DAY, "upto").alias("upto"))
    issues = moves.where("turnover < 0").select(
        *DAY, F.struct("move_id", "document", "transaction_type").alias("issue"), _total(-F.col("turnover"), DAY, "move_id").alias("upto")
    )
    used = _stretches(supplied.unionByName(issues, allowMissingColumns=True), DAY, "production_day", "issue")
    return used.select(
        *KEY, "production_day", "issue.move_id", "oper_day", "issue.document", "issue.transaction_type", F.col("qty").cast(QTY).alias("used_qty")
    )
