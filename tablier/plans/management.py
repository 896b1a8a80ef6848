"""The monthly management report: one row per restaurant and month, and one for the chain."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablier.functions.cleaning import phone_digits
from tablier.plans.sales import YEAR_END, YEAR_START, counted_lines
from tablier.schemas import MONEY

MONTH = ["department", "month"]


def _levels(rows: DataFrame, day: str, *columns: str | Column) -> DataFrame:
    """Rows of named restaurants in the year, once for their restaurant and once for the chain (NULL)."""
    kept = rows.where((F.col("department") != "") & (F.col(day) >= F.lit(YEAR_START)) & (F.col(day) < F.lit(YEAR_END)))
    both = F.explode(F.array("department", F.lit(None).cast("string"))).alias("department")
    return kept.select(both, F.trunc(day, "month").alias("month"), *columns)


def _summed(rows: DataFrame, day: str, **figures: str | Column) -> DataFrame:
    """Sums per month that restaurants add up to the chain's."""
    # Added up per restaurant and day first, so that the chain's rows are few.
    daily = rows.groupBy("department", day).agg(*[F.sum(value).alias(name) for name, value in figures.items()])
    return _levels(daily, day, *figures).groupBy(*MONTH).agg(*[F.sum(name).alias(name) for name in figures])


def _distinct(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Different values per month, each counted once for a restaurant and once for the chain."""
    seen = rows.select("department", F.trunc("open_date", "month").alias("open_date"), value.alias("value")).where("value IS NOT NULL").distinct()
    return _levels(seen, "open_date", "value").distinct().groupBy(*MONTH).agg(F.count(F.lit(1)).alias(name))


def restaurant_month_report(lines: DataFrame, lateness: DataFrame, discrepancies: DataFrame, margin_and_payroll: DataFrame) -> DataFrame:
    """Sales, customers, deliveries, count errors and labour share per restaurant and month of 2025.

    ``lateness`` holds deliveries per restaurant and day, ``discrepancies``
    batches per count day, ``margin_and_payroll`` sales totals beside payroll.
    Rows without a restaurant are left out everywhere. An order or customer of
    several restaurants counts once for the chain. ``labor_share`` compares
    labour with the revenue of days that have payroll, and is NULL without any.
    """
    counted = counted_lines(lines, YEAR_START, YEAR_END)
    parts = [
        _summed(
            margin_and_payroll, "oper_day", revenue="revenue", product_cost="product_cost", labor_cost="labor_cost",
            paid_revenue=F.when(F.col("labor_cost").isNotNull(), F.col("revenue")),
        ),
        _distinct(counted, F.col("order_id"), "orders"),
        _distinct(counted, phone_digits("delivery_phone"), "customers"),
        _summed(lateness, "open_date", deliveries="deliveries", late="late"),
        _summed(discrepancies, "anchor_day", counted_batches="batch_rows", mismatched="mismatched"),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    figures = [c for c in together.columns if c not in MONTH]
    rows = together.groupBy(*MONTH).agg(*[F.sum(c).alias(c) for c in figures])
    money = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY).alias(c)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    share = F.col("labor_cost").cast("double") / F.nullif(F.col("paid_revenue"), F.lit(0)).cast("double")
    return rows.select(
        *MONTH, money("revenue"), money("product_cost"), *map(count, ("orders", "customers", "deliveries", "late", "counted_batches", "mismatched")),
        F.col("labor_cost").cast(MONEY).alias("labor_cost"), share.alias("labor_share"),
    )
