"""Grouped reports over fact tables.

Sales lines can land twice as identical copies, so every report sums over
*distinct* lines. The plans are shaped for skewed data: the only full shuffle
is keyed on an order or line id (uniform, since no order is large); grouping
to the report grain then happens on partial aggregates, so a restaurant that
holds a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablier.schemas import COURIER, MONEY, PICKUP


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def line_report(
    lines: DataFrame,
    dimensions: Sequence[str],
    measures: Mapping[str, object],
    *,
    line_key: str | None = "line_id",
    order_key: str | None = None,
    orders_as: str | None = None,
    null_as_zero: bool = True,
    money: bool = True,
) -> DataFrame:
    """Sum ``measures`` per group of ``dimensions`` over distinct lines.

    ``measures`` maps an output name to a column name or expression evaluated
    per line. Copies of a line (same ``line_key``) count once; ``line_key=None``
    keeps every row. With ``orders_as``, the number of distinct ``order_key``
    per group is added under that name. ``null_as_zero`` makes NULL add 0
    (a group of only NULLs gives 0); otherwise such a group stays NULL.
    """
    dims = list(dimensions)
    names = list(measures)
    per_line = [_c(measures[m]).alias(m) for m in names]
    grain = [order_key] if order_key else []
    lk = [line_key] if line_key else []
    proj = lines.select(*dims, *grain, *lk, *per_line)
    if order_key:
        # Co-locate each order: the line dedupe and the per-order sums below
        # then reuse this one partitioning instead of shuffling twice.
        proj = proj.repartition(order_key)
    if line_key:
        proj = proj.groupBy(*dims, *grain, line_key).agg(*[F.any_value(m).alias(m) for m in names])

    def first_sum(m):
        return F.sum(F.coalesce(F.col(m), F.lit(0)) if null_as_zero else F.col(m)).alias(m)

    if order_key:
        per_order = proj.groupBy(*dims, order_key).agg(*[first_sum(m) for m in names])
        aggs = [F.sum(m).alias(m) for m in names]
        if orders_as:
            aggs = [F.count(F.lit(1)).alias(orders_as)] + aggs
        out = per_order.groupBy(*dims).agg(*aggs)
    else:
        aggs = [first_sum(m) for m in names]
        if orders_as:
            raise ValueError("orders_as needs order_key")
        out = proj.groupBy(*dims).agg(*aggs)
    if money:
        out = out.select(*dims, *([orders_as] if orders_as else []), *[F.col(m).cast(MONEY).alias(m) for m in names])
    return out


def channel_measures(
    by: str = "delivery_service_type",
    values: Mapping[str, str] | None = None,
    measures: Mapping[str, str] | None = None,
) -> dict[str, Column]:
    """Per-line expressions for the total and per-channel measures.

    The total counts every line; a channel column is NULL on other lines, so
    its sum is NULL where the group has no line of that channel, and 0 where
    its lines' measures are all NULL.
    """
    values = values or {"courier": COURIER, "pickup": PICKUP}
    measures = measures or {"revenue": "dish_sum_int", "discount": "discount_sum", "product_cost": "product_cost"}
    out: dict[str, Column] = {}
    for name, src in measures.items():
        out[name] = F.coalesce(F.col(src), F.lit(0))
    for suffix, value in values.items():
        for name, src in measures.items():
            out[f"{name}_{suffix}"] = F.when(F.col(by) == value, F.coalesce(F.col(src), F.lit(0)))
    return out


def channel_split(lines: DataFrame, keys: Sequence[str] = ("department", "oper_day"), *, line_key: str | None = "line_id") -> DataFrame:
    """Revenue, discount and cost for all lines, courier lines and pickup lines.

    One pass over the facts: the three channels are conditional sums of the
    same aggregation rather than three scans.
    """
    return line_report(lines, keys, channel_measures(), line_key=line_key, null_as_zero=False)


def document_rollup(postings: DataFrame, *, move_key: str | None = "move_id", order_by: str = "move_id") -> DataFrame:
    """Roll stock postings up by document, or by day where there is none.

    An empty document is no document; white space is a document. With a
    document: one row per (department, product_num, document,
    transaction_type) carrying the latest oper_day. Without: one row per
    (department, oper_day, product_num, transaction_type). Turnover is summed
    with NULL as 0; names come from the posting that sorts first by
    ``order_by``, even when NULL. Copies of a posting (same ``move_key``)
    count once.
    """
    doc = F.nullif(F.col("document"), F.lit(""))
    p = postings.select(
        "department", "product_num", doc.alias("document"), "transaction_type", "oper_day",
        "product_name", "product_type", "measure_unit", "turnover",
        *([move_key] if move_key and move_key != order_by else []),
        F.col(order_by).alias("__ord"),
    )
    p = p.withColumn("__day_key", F.when(F.col("document").isNull(), F.col("oper_day")))
    key = ["department", "product_num", "document", "transaction_type", "__day_key"]
    if move_key:
        # First level removes copies; it shuffles on the posting id, which is
        # uniform, so a hot product or day never concentrates in one task.
        # Copies are identical, so the text columns can join the grouping key;
        # that keeps this full-size level a hash aggregation.
        mk = "__ord" if move_key == order_by else move_key
        p = p.groupBy(*key, mk, "oper_day", "product_name", "product_type", "measure_unit").agg(
            F.any_value("turnover").alias("turnover"),
            *([F.any_value("__ord").alias("__ord")] if mk != "__ord" else []),
        )
    out = p.groupBy(*key).agg(
        F.max("oper_day").alias("oper_day"),
        F.min_by(F.struct("product_name", "product_type", "measure_unit"), F.col("__ord")).alias("__names"),
        F.sum(F.coalesce(F.col("turnover"), F.lit(0))).cast(MONEY).alias("turnover"),
    )
    return out.select(
        "department", "product_num", "document", "transaction_type", "oper_day",
        "__names.product_name", "__names.product_type", "__names.measure_unit", "turnover",
    )


def distinct_dimensions(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``dimensions``: a report with no measures."""
    return df.select(*dimensions).distinct()


def row_count(df: DataFrame) -> int:
    """Number of rows of ``df``."""
    return df.count()
