"""First-in-first-out batch balances from stock postings.

Per restaurant and product, a day with positive net turnover creates a batch;
a day with negative net turnover issues stock, oldest batch first. For
snapshot day ``s`` and batch ``b`` produced on ``p(b) <= s``::

    qty_closing = max(0, min(q(b), R(b) - I(s)))

where ``R(b)`` is all receipts up to and including ``b`` and ``I(s)`` all
issues up to ``s``. Only positive balances are emitted.

The plan never pairs every batch with every later day. A batch dies on the
first day its cumulative issues reach ``R(b)``; that day is found with one
running window over batches and issue days sorted by quantity. Only the days
a batch is alive are generated, so the work is proportional to the output.
The first aggregation shuffles on the posting id, so a product or restaurant
holding a large share of the postings never lands whole in one task; every
later step runs on the daily grain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablier.operators.dedupe import last_per_key
from tablier.schemas import BALANCE_COLUMNS, QTY

KEY = ["department", "product_num"]


def daily_net(postings: DataFrame, *, move_key: str | None = "move_id", last_day: dt.date | None = None) -> DataFrame:
    """Net turnover per (department, product_num, oper_day); NULL adds 0."""
    p = postings
    if last_day is not None:
        p = p.where(F.col("oper_day") <= F.lit(last_day))
    if move_key:
        p = p.groupBy(*KEY, "oper_day", move_key).agg(F.any_value("turnover").alias("turnover"))
    return p.groupBy(*KEY, "oper_day").agg(F.sum(F.coalesce(F.col("turnover"), F.lit(0))).alias("net"))


def batch_balances(
    postings: DataFrame,
    snap_start: dt.date,
    snap_end: dt.date,
    *,
    move_key: str | None = "move_id",
) -> DataFrame:
    """Closing quantity of each live batch for every snapshot day in ``[snap_start, snap_end]``.

    ``postings`` needs department, product_num, product_name, oper_day and
    turnover (and ``move_key`` when copies must count once). Postings up to
    ``snap_end`` all count, including those before ``snap_start``; the
    product name is the least over all postings.
    """
    daily = named_daily_net(postings, move_key)
    return _balances(daily.withColumn("first_day", F.lit(snap_start)).withColumn("last_day", F.lit(snap_end)), KEY)


def named_daily_net(postings: DataFrame, move_key: str | None = "move_id") -> DataFrame:
    """Net turnover per product and day, with the least product name over all its postings."""
    p = postings
    if move_key:
        p = p.groupBy(*KEY, "oper_day", move_key, "product_name").agg(F.any_value("turnover").alias("turnover"))
    daily = p.groupBy(*KEY, "oper_day").agg(
        F.sum(F.coalesce(F.col("turnover"), F.lit(0))).alias("net"), F.min("product_name").alias("__name")
    )
    # The daily grain is small, but the live days generated from it are many
    # times larger. A fixed partition count (which adaptive execution does not
    # coalesce) keeps that growth spread over the cluster; every window below
    # reuses this one partitioning.
    parts = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    daily = daily.repartition(parts, *KEY)
    return daily.select(*KEY, "oper_day", "net", F.min("__name").over(Window.partitionBy(*KEY)).alias("product_name"))


def _balances(daily: DataFrame, key: list[str]) -> DataFrame:
    """Live batches for every day from ``first_day`` to ``last_day``, first in, first out within each ``key``."""
    running = Window.partitionBy(*key).orderBy("oper_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = daily.where(F.col("oper_day") <= F.col("last_day")).select(
        *key, "oper_day", "net", "product_name", "first_day", "last_day",
        F.sum(F.when(F.col("net") > 0, F.col("net")).otherwise(F.lit(0))).over(running).alias("receipts"),
        F.sum(F.when(F.col("net") < 0, -F.col("net")).otherwise(F.lit(0))).over(running).alias("issues"),
    )
    # A positive day is a batch (its value: receipts so far), a negative day
    # an issue (its value: issues so far). Sorted by value descending, the
    # issue days before a batch are exactly those whose cumulative issues
    # reach its receipts, and the earliest of them is the day it runs out.
    kind = F.when(F.col("net") > 0, 0).otherwise(1)
    value = F.when(F.col("net") > 0, F.col("receipts")).otherwise(F.col("issues"))
    by_value = Window.partitionBy(*key).orderBy(value.desc(), kind.desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lives = cum.where(F.col("net") != 0).select(
        *key, "product_name", "oper_day", "net", "receipts", "first_day", "last_day", kind.alias("kind"),
        F.min(F.when(kind == 1, F.col("oper_day"))).over(by_value).alias("dies_on"),
    ).where(F.col("kind") == 0)
    first = F.greatest("oper_day", "first_day")
    last = F.least(F.date_sub("dies_on", 1), F.col("last_day"))
    alive = lives.where(first <= last).select(
        *key, "product_name", F.col("oper_day").alias("production_day"), F.col("net").alias("qty"), "receipts",
        F.explode(F.sequence(first, last)).alias("snapshot_day"),
    )
    # Issues to date on each live day: the cumulative issues of the last
    # posting day on or before it, found by a running window over both.
    issues_type = cum.schema["issues"].dataType
    marks = cum.select(
        *key, F.lit(None).cast("string").alias("product_name"), F.col("oper_day").alias("snapshot_day"), "issues",
        F.lit(0).alias("kind"), F.lit(None).cast("date").alias("production_day"),
        F.lit(None).cast(cum.schema["net"].dataType).alias("qty"), F.lit(None).cast(cum.schema["receipts"].dataType).alias("receipts"),
    )
    probes = alive.select(
        *key, "product_name", "snapshot_day", F.lit(None).cast(issues_type).alias("issues"), F.lit(1).alias("kind"),
        "production_day", "qty", "receipts",
    )
    by_day = Window.partitionBy(*key).orderBy("snapshot_day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = (
        marks.unionByName(probes)
        .select("*", F.last("issues", ignorenulls=True).over(by_day).alias("issued"))
        .where(F.col("kind") == 1)
    )
    qty = F.greatest(F.lit(0), F.least(F.col("qty"), F.col("receipts") - F.coalesce(F.col("issued"), F.lit(0))))
    out = located.select(*KEY, "product_name", "snapshot_day", "production_day", qty.cast(QTY).alias("qty_closing"))
    return out.where(F.col("qty_closing") > 0).select(*BALANCE_COLUMNS)


def balances_after_counts(postings: DataFrame, counts: DataFrame, snap_start: dt.date, snap_end: dt.date) -> DataFrame:
    """Batch balances as in ``batch_balances`` that restart from each manual count of a product.

    A count states the stock at the end of its ``anchor_day``: from then on only
    the batches it lists, those of later days and later issues count. Counts
    without a production day, or with one after the count, are ignored; of
    several counts of one batch the last entered holds.
    """
    counts = counts.where("production_day <= anchor_day").select(*KEY, "anchor_day", "production_day", "qty_fact", "entered_at", "count_id")
    counts = last_per_key(counts, [*KEY, "anchor_day", "production_day"], ["entered_at", "count_id"])
    anchors = counts.select(*KEY, "anchor_day").distinct()
    daily = named_daily_net(postings)
    # A posting day belongs to the last count before it; one on the day of a count is part of what was counted.
    marks = daily.select(*KEY, "oper_day", "net", "product_name", F.lit(None).cast("date").alias("anchor_day")).unionByName(
        anchors.select(*KEY, F.col("anchor_day").alias("oper_day"), "anchor_day"), allowMissingColumns=True
    )
    in_turn = Window.partitionBy(*KEY).orderBy("oper_day", F.col("anchor_day").asc_nulls_first())
    placed = marks.select(
        *KEY, "oper_day", "net", F.min("product_name").over(Window.partitionBy(*KEY)).alias("product_name"), F.col("anchor_day").alias("anchor"),
        F.last("anchor_day", ignorenulls=True).over(in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("counted_on"),
        F.first("anchor_day", ignorenulls=True).over(in_turn.rowsBetween(1, Window.unboundedFollowing)).alias("next_anchor"),
    )
    posted = placed.where("anchor IS NULL").drop("anchor")
    # Each count's batches take the place of the postings before it.
    heads = placed.where("anchor IS NOT NULL").select(*KEY, "product_name", "next_anchor", F.col("anchor").alias("anchor_day"))
    counted = counts.where("qty_fact > 0").join(heads, [*KEY, "anchor_day"]).select(
        *KEY, F.col("production_day").alias("oper_day"), F.col("qty_fact").cast(daily.schema["net"].dataType).alias("net"),
        "product_name", F.col("anchor_day").alias("counted_on"), "next_anchor",
    )
    spans = posted.unionByName(counted).withColumn("first_day", F.greatest(F.col("counted_on"), F.lit(snap_start)))
    spans = spans.withColumn("last_day", F.least(F.date_sub("next_anchor", 1), F.lit(snap_end)))
    return _balances(spans.drop("next_anchor"), [*KEY, "counted_on"])


def replace_range(stored: DataFrame, fresh: DataFrame, day: str, start: dt.date, end: dt.date) -> DataFrame:
    """Stored rows outside ``[start, end)`` plus fresh rows inside it.

    Stored rows inside the range vanish even on days the fresh rows lack.
    An empty range (``start >= end``) changes nothing.
    """
    if start >= end:
        return stored
    inside = (F.col(day) >= F.lit(start)) & (F.col(day) < F.lit(end))
    return stored.where(~F.coalesce(inside, F.lit(False))).unionByName(fresh.where(inside).select(*stored.columns))
