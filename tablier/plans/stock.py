"""Stock movements, batch balances and plan-against-count reconciliation.

The nightly stock job loads postings of a lookback period, rolls them up by
document, merges them into the stored stock table, refreshes batch balances
and rebuilds the discrepancy table against manual counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablier.functions.cleaning import canonical_code
from tablier.functions.predicates import in_period, include
from tablier.operators.lifecycle import batch_balances
from tablier.operators.merge import merge_by_key
from tablier.operators.reconcile import discrepancies
from tablier.operators.reports import document_rollup
from tablier.operators.topk import period_sample
from tablier.schemas import MONEY, QTY, STOCK_QUANTITY_CANDIDATES
from tablier.sinks import tables

YEAR_START = dt.date(2025, 1, 1)
YEAR_END = dt.date(2026, 1, 1)
YEAR_LAST = dt.date(2025, 12, 31)

# A stored stock table is cut by product into so many slices, since a document's row may move to another day.
SLICES = 64

ROUTE_KEY = ["department", "product_num", "document", "transaction_type", "__day_key"]


def period_postings(postings: DataFrame, start=YEAR_START, end=YEAR_END, departments=None, products=None) -> DataFrame:
    """Postings the ledger files under days of ``[start, end)``, optionally listed ones."""
    p = in_period(postings, "filter_day", start, end)
    p = include(p, "department", departments)
    return include(p, "product_num", products)


def rollup(postings: DataFrame, start=YEAR_START, end=YEAR_END, departments=None, products=None) -> DataFrame:
    """Stock postings of a period rolled up by document (or by day without one)."""
    return document_rollup(period_postings(postings, start, end, departments, products))


def quantity_column(target_columns: Sequence[str], candidates: Sequence[str] = STOCK_QUANTITY_CANDIDATES) -> str:
    """The first quantity column the stored table has; fails without one or without ``document``."""
    cols = set(target_columns)
    if "document" not in cols:
        raise ValueError("the stored stock table has no document column")
    for c in candidates:
        if c in cols:
            return c
    raise ValueError(f"the stored stock table has none of the quantity columns {list(candidates)}")


def conform(rows: DataFrame, target: DataFrame) -> DataFrame:
    """Rename the rolled-up turnover to the stored table's quantity column."""
    q = quantity_column(target.columns)
    return rows if q == "turnover" else rows.withColumnRenamed("turnover", q)


def product_slice() -> Column:
    """The slice of the stored stock table that a product's rows are in."""
    return F.pmod(F.xxhash64("department", "product_num"), F.lit(SLICES))


def merge_stock(store: DataFrame, rows: DataFrame, run_ts=None) -> DataFrame:
    """Merge rolled-up rows into the stored stock table by their own keys.

    Rows with a document match on (department, product_num, document,
    transaction_type) and may move to another day; rows without one match on
    (department, product_num, transaction_type, oper_day) with NULL document.
    Both routes are one merge on a route key whose day part is NULL for
    document rows. Matches are replaced, never added to.
    """
    rows = conform(rows, store)
    route = F.when(F.col("document").isNull(), F.col("oper_day"))
    t = store.withColumn("__day_key", route)
    s = rows.withColumn("__day_key", route)
    merged = merge_by_key(t, s, ROUTE_KEY, stamp_column="updated_at" if "updated_at" in store.columns else None, run_ts=run_ts)
    return merged.drop("__day_key")


def stock_transactions(postings: DataFrame, store: DataFrame, start=YEAR_START, end=YEAR_END, departments=None, products=None, run_ts=None) -> DataFrame:
    """Postings of a period rolled up by document and merged into the stored stock table."""
    return merge_stock(store, rollup(postings, start, end, departments, products), run_ts)


def stock_sample(store: DataFrame, start=dt.date(2025, 12, 25), end=YEAR_END, n: int = 10) -> DataFrame:
    """First stored stock rows of a period as a load check."""
    return period_sample(
        store, "oper_day", start, end,
        ["oper_day", "department", "product_num", "document", "transaction_type"],
        ["oper_day", "department", "product_num", "product_name", "document", "transaction_type", "turnover"], n,
    )


def lifecycle(postings: DataFrame, snap_start=YEAR_START, snap_end=YEAR_LAST, *, move_key: str | None = "move_id") -> DataFrame:
    """FIFO batch balances for every snapshot day of ``[snap_start, snap_end]``."""
    return batch_balances(postings, snap_start, snap_end, move_key=move_key)


def refresh_balances(spark: SparkSession, table_dir: str, postings: DataFrame, start: dt.date, end: dt.date) -> None:
    """Recompute the balances of snapshot days in ``[start, end)`` in a table stored by month."""
    if start < end:
        tables.replace_days(spark, table_dir, batch_balances(postings, start, end - dt.timedelta(days=1)), "snapshot_day", start, end)


def discrepancy_summary(rows: DataFrame) -> DataFrame:
    """Per restaurant and count day: batches, mismatches and totals."""
    return rows.groupBy("department", "anchor_day").agg(
        F.count_distinct("product_num").alias("products"),
        F.count(F.lit(1)).alias("batch_rows"),
        F.count(F.when(F.col("diff_qty") != 0, 1)).alias("mismatched"),
        F.sum("plan_qty").cast(QTY).alias("plan_total"),
        F.sum("fact_qty").cast(QTY).alias("fact_total"),
        F.sum(F.abs("diff_qty")).cast(QTY).alias("abs_diff_total"),
    )


def document_span_check(postings: DataFrame) -> DataFrame:
    """Documents whose postings fall on more than one day (all days, copies once)."""
    p = postings.where(F.col("document").isNotNull() & (F.col("document") != ""))
    keys = ["department", "product_num", "document", "transaction_type"]
    per_move = p.groupBy(*keys, "move_id").agg(F.any_value("oper_day").alias("oper_day"), F.any_value("turnover").alias("turnover"))
    out = per_move.groupBy(*keys).agg(
        F.min("oper_day").alias("first_day"), F.max("oper_day").alias("last_day"),
        F.count_distinct("oper_day").alias("days"),
        F.sum(F.coalesce(F.col("turnover"), F.lit(0))).cast(MONEY).alias("turnover"),
    )
    return out.where(F.col("days") > 1)


def negative_stock_days(postings: DataFrame) -> DataFrame:
    """Posting days on which a product's running stock is below zero."""
    from pyspark.sql import Window

    from tablier.operators.lifecycle import daily_net

    daily = daily_net(postings)
    w = Window.partitionBy("department", "product_num").orderBy("oper_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bal = daily.select("department", "product_num", "oper_day", F.sum("net").over(w).alias("balance"))
    return bal.where(F.col("balance") < 0).select("department", "product_num", "oper_day", F.col("balance").cast(QTY).alias("balance"))


def repeated_counts_check(counts: DataFrame) -> DataFrame:
    """Batches counted more than once (NULL matching NULL)."""
    keys = ["department", "product_num", "anchor_day", "production_day"]
    out = counts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("entries"),
        F.min("qty_fact").alias("qty_min"), F.max("qty_fact").alias("qty_max"),
        F.min("entered_at").alias("first_entered"), F.max("entered_at").alias("last_entered"),
    )
    return out.where(F.col("entries") > 1)


def code_mismatch_check(counts: DataFrame, balances: DataFrame) -> DataFrame:
    """Counts whose code meets a planned product only after dropping leading zeros."""
    planned = balances.select("department", F.col("snapshot_day").alias("anchor_day"), "product_num").distinct()
    exact = counts.join(planned, ["department", "anchor_day", "product_num"], "left_anti")
    canon_planned = planned.select(
        "department", "anchor_day", canonical_code("product_num").alias("__canon"), F.col("product_num").alias("planned_num")
    )
    cand = exact.withColumn("__canon", canonical_code("product_num")).join(canon_planned, ["department", "anchor_day", "__canon"])
    return cand.groupBy("count_id", "department", "product_num").agg(F.min("planned_num").alias("planned_num"))


def product_keys(*tables: DataFrame) -> DataFrame:
    """Every distinct product code of the given tables with its canonical form."""
    codes = None
    for t in tables:
        c = t.select("product_num").where(F.col("product_num").isNotNull())
        codes = c if codes is None else codes.unionByName(c)
    return codes.distinct().select("product_num", canonical_code("product_num").alias("canon_num"))


def run_nightly(
    spark: SparkSession,
    postings: DataFrame,
    store: DataFrame,
    counts: DataFrame,
    items: DataFrame,
    out_dir: str,
    start=YEAR_START,
    end=YEAR_END,
    snap_start=YEAR_START,
    snap_end=YEAR_LAST,
    run_ts=None,
) -> dict[str, DataFrame]:
    """The nightly stock job: merge movements, refresh balances, rebuild discrepancies.

    Each stage is written to a new folder of this run under ``out_dir``
    (``run=<id>/<table>``; nothing there is overwritten) and the next stage
    reads what was written, which also cuts the lineage between stages.
    Stages 2 and 3 run even when stage 1 loads no rows. Returns the three
    written tables and the load-check sample.
    """
    import uuid

    base = f"{out_dir.rstrip('/')}/run={uuid.uuid4().hex[:12]}"
    stock = stock_transactions(postings, store, start, end, run_ts=run_ts)
    stock.write.mode("errorifexists").parquet(f"{base}/stock_tx")
    stock = spark.read.parquet(f"{base}/stock_tx")
    balances = lifecycle(stock, snap_start, snap_end, move_key=None)
    balances.write.mode("errorifexists").parquet(f"{base}/batch_daily_lifecycle")
    balances = spark.read.parquet(f"{base}/batch_daily_lifecycle")
    diff = discrepancies(balances, counts, items)
    stamped = diff.withColumn("created_at", F.lit(run_ts).cast("timestamp_ntz") if run_ts else F.localtimestamp()).withColumn(
        "updated_at", F.col("created_at")
    )
    stamped.write.mode("errorifexists").parquet(f"{base}/batch_anchor_diff")
    return {
        "stock_tx": stock,
        "batch_daily_lifecycle": balances,
        "batch_anchor_diff": spark.read.parquet(f"{base}/batch_anchor_diff"),
        "sample": stock_sample(stock, start if start else YEAR_START, end),
    }


def stock_store_drift(postings: DataFrame, store: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Stored stock rows that a full reload of ``[start, end)`` would change.

    Compares the stored table with a fresh rollup of the period by merge key
    (document key, or day key without a document). ``status`` is
    ``missing`` (no stored row), ``stale`` (day or turnover differ) or
    ``orphan`` (a stored row of the period that no posting supports). Short
    lookbacks leave stale rows when a document spans the lookback start.
    """
    route = F.when(F.col("document").isNull(), F.col("oper_day"))
    fresh = rollup(postings, start, end).withColumn("__day_key", route).withColumn("__f", F.lit(True)).alias("f")
    stored = store.withColumn("__day_key", route).withColumn("__s", F.lit(True)).alias("s")
    cond = None
    for k in ROUTE_KEY:
        c = F.col(f"f.{k}").eqNullSafe(F.col(f"s.{k}"))
        cond = c if cond is None else cond & c
    j = fresh.join(stored, cond, "full_outer")
    has_f, has_s = F.col("f.__f").isNotNull(), F.col("s.__s").isNotNull()
    # A document may be stored under a day outside the period, so only unmatched rows are held to it.
    inside = (F.col("s.oper_day") >= F.lit(start)) & (F.col("s.oper_day") < F.lit(end))
    status = (
        F.when(~has_s, "missing")
        .when(~has_f, F.when(inside, "orphan"))
        .when(~F.col("f.oper_day").eqNullSafe(F.col("s.oper_day")) | ~F.col("f.turnover").eqNullSafe(F.col("s.turnover")), "stale")
    )
    out = j.select(
        *[F.when(has_f, F.col(f"f.{k}")).otherwise(F.col(f"s.{k}")).alias(k) for k in ("department", "product_num", "document", "transaction_type")],
        F.col("s.oper_day").alias("stored_day"), F.col("f.oper_day").alias("fresh_day"),
        F.col("s.turnover").cast(MONEY).alias("stored_turnover"), F.col("f.turnover").cast(MONEY).alias("fresh_turnover"),
        status.alias("status"),
    )
    return out.where(F.col("status").isNotNull())
