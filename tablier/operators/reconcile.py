"""Plan against count: aligning planned balances with manual stock counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablier.functions.cleaning import canonical_code
from tablier.schemas import DISCREPANCY_COLUMNS, QTY

ALIGN_KEYS = ["department", "product_num", "anchor_day", "production_day"]


def in_scope(plan: DataFrame, anchors: DataFrame) -> DataFrame:
    """All planned batches of each (department, day, product) that was counted."""
    scope = anchors.select("department", F.col("anchor_day").alias("snapshot_day"), "product_num").distinct()
    return plan.join(scope, ["department", "snapshot_day", "product_num"], "left_semi")


def align(plan: DataFrame, fact: DataFrame, keys: Sequence[str] = ALIGN_KEYS) -> DataFrame:
    """Full outer equi-join of plan and fact rows; NULL keys never match."""
    return plan.join(fact, list(keys), "full_outer")


def name_list(items: DataFrame) -> DataFrame:
    """One name per canonical product code: the least listed name."""
    return items.select(canonical_code("product_num").alias("__canon"), "product_name").groupBy("__canon").agg(
        F.min("product_name").alias("__list_name")
    )


def lookup_name(df: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``__list_name``, joined on the canonical code of ``product_num``.

    The list is reduced to one row per code first, so no row is multiplied.
    """
    names = name_list(items)
    return df.withColumn("__canon", canonical_code("product_num")).join(names, "__canon", "left").drop("__canon")


def discrepancies(balances: DataFrame, counts: DataFrame, items: DataFrame) -> DataFrame:
    """Planned against counted quantity for every batch of every counted product and day.

    Plan rows are the balances of counted (department, day, product); counts
    are taken as they are, repeats included. Missing sides count as 0;
    ``diff_qty = fact_qty - plan_qty``. Rows where both are 0 are dropped.
    """
    plan = in_scope(balances, counts).select(
        "department", "product_num", F.col("product_name").alias("__plan_name"),
        F.col("snapshot_day").alias("anchor_day"), "production_day", F.col("qty_closing").alias("__plan"),
    )
    fact = counts.select(
        "department", "product_num", F.col("product_name").alias("__fact_name"), "anchor_day", "production_day",
        F.col("qty_fact").alias("__fact"),
    )
    joined = lookup_name(align(plan, fact), items)
    plan_qty = F.coalesce(F.col("__plan"), F.lit(0)).cast(QTY)
    fact_qty = F.coalesce(F.col("__fact"), F.lit(0)).cast(QTY)
    out = joined.select(
        "department", "product_num",
        F.coalesce("__fact_name", "__plan_name", "__list_name").alias("product_name"),
        "anchor_day", "production_day", plan_qty.alias("plan_qty"), fact_qty.alias("fact_qty"),
        (fact_qty - plan_qty).cast(QTY).alias("diff_qty"),
    )
    return out.where((F.col("plan_qty") != 0) | (F.col("fact_qty") != 0)).select(*DISCREPANCY_COLUMNS)
