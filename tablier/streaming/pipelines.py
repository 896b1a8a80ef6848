"""Streaming versions of the hourly, margin, delivery and stock loads.

Each micro-batch is stored first. The days or products that it touches are then
computed anew from all their stored rows, by the same operators as in the batch
jobs, and merged into a table cut into slices (``tablier.sinks.tables``), which
is therefore current after every batch. Nothing is dropped for lateness, and
copies or a batch that is replayed after a stop change nothing. Read the table
with ``tables.read_latest``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablier.functions.predicates import period_condition
from tablier.operators.merge import merge_by_key
from tablier.plans.delivery import delivery_records, resolve_deliveries
from tablier.plans.sales import load_hourly, margin_report, merge_margin
from tablier.plans.stock import merge_stock, product_slice, rollup
from tablier.schemas import DELIVERY_KEY
from tablier.sinks import tables

YEAR_START = dt.date(2025, 1, 1)
YEAR_END = dt.date(2026, 1, 1)
YEAR_LAST = dt.date(2025, 12, 31)
HOURLY_KEY = ["department", "oper_day", "hour"]

# What a posting's stored row is made from: all postings that agree in these.
STOCK_DOCUMENT = ["department", "product_num", "transaction_type", "document"]


def _start(
    rows: DataFrame,
    table_dir: str,
    checkpoint: str,
    trigger: dict | None,
    *,
    part: Column,
    report: Callable[[DataFrame], DataFrame],
    slice_by: Column,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    touched: Sequence[str] = (),
):
    """Start a stream that stores ``rows``, reports on the parts they touch and merges the report into a table.

    Rows are stored by ``part``, and only the parts of a batch are read again.
    With ``touched``, the report is made only from rows that agree with one of
    the batch in these columns, an empty text being the same as none.
    """
    arrived = f"{table_dir.rstrip('/')}/arrived"
    same = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in touched]).alias("_touched") if touched else None

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark, named = batch.sparkSession, batch.withColumn("_part", part.cast("string"))
        parts = [r["_part"] for r in named.select("_part").distinct().collect()]
        if not parts:
            return
        # Rebalanced, so that a part gets one file from a small batch rather than one from each task.
        named.hint("rebalance", F.col("_part")).write.mode("append").partitionBy("_part").parquet(arrived)
        stored = spark.read.schema(batch.schema).parquet(*[f"{arrived}/_part={p}" for p in parts])
        if touched:
            stored = stored.select("*", same).join(batch.select(same).distinct(), "_touched", "left_semi").drop("_touched")
        rows = report(stored)
        if not tables.is_sliced(spark, table_dir):
            tables.create(spark, table_dir, rows.limit(0), slice_by)
        tables.update(spark, table_dir, rows, slice_by, merge)

    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def hourly_stream(lines: DataFrame, table_dir: str, checkpoint: str, start=YEAR_START, end=YEAR_END, trigger=None):
    """Keep the hourly orders, revenue and discount table current over a stream of sales lines."""
    return _start(
        lines.where(period_condition("open_date", start, end)), table_dir, checkpoint, trigger,
        part=F.trunc("open_date", "week"), touched=["open_date"], report=lambda rows: load_hourly(rows, start, end),
        slice_by=tables.month("oper_day"), merge=lambda stored, new: merge_by_key(stored, new, HOURLY_KEY),
    )


def margin_stream(lines: DataFrame, table_dir: str, checkpoint: str, start=YEAR_START, end=YEAR_END, run_ts=None, trigger=None):
    """Keep the stored margin table (total, courier, pickup) current over a stream of sales lines.

    The table under ``table_dir`` must exist, sliced by the months of its days.
    """
    return _start(
        lines.where(period_condition("open_date", start, end)), table_dir, checkpoint, trigger,
        part=F.trunc("open_date", "week"), touched=["open_date"], report=lambda rows: margin_report(rows, start, end),
        slice_by=tables.month("oper_day"), merge=lambda stored, new: merge_margin(stored, new, run_ts),
    )


def delivery_stream(lines: DataFrame, table_dir: str, checkpoint: str, start=YEAR_START, end=YEAR_LAST, trigger=None):
    """Keep the courier delivery table current over a stream of sales lines.

    Per key, the first record in the 17-column order fixes opening time,
    opening day and region and the last gives the rest, whatever the arrival order.
    """
    return _start(
        delivery_records(lines, start, end), table_dir, checkpoint, trigger,
        part=F.trunc("delivery_cooking_finish_time", "week"), touched=DELIVERY_KEY, report=resolve_deliveries,
        slice_by=tables.month("delivery_cooking_finish_time"), merge=lambda stored, new: merge_by_key(stored, new, DELIVERY_KEY),
    )


def stock_stream(postings: DataFrame, table_dir: str, checkpoint: str, start=YEAR_START, end=YEAR_END, run_ts=None, trigger=None):
    """Keep the stored stock table current over a stream of postings.

    A document's row always carries the sum of all its postings so far and
    its latest day, never the partial sum of the newest batch. The table under
    ``table_dir`` must exist, sliced by ``product_slice``.
    """
    return _start(
        postings.where(period_condition("filter_day", start, end)), table_dir, checkpoint, trigger,
        part=product_slice(), report=lambda rows: rollup(rows, start, end), touched=STOCK_DOCUMENT,
        slice_by=product_slice(), merge=lambda stored, new: merge_stock(stored, new, run_ts),
    )
