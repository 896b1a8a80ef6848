"""Resolving several rows per key into one (last wins, first fixes)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence,
    first_columns: Sequence[str] = (),
) -> DataFrame:
    """One row per key (NULL matching NULL): the row that sorts last wins.

    ``order_by`` is compared ascending with NULL lowest. Columns named in
    ``first_columns`` come instead from the row that sorts first, which is how
    insert-only columns behave when rows are applied one after another.

    This is a single ``groupBy`` with ``max_by``/``min_by`` over a struct, so
    Spark aggregates partially before the shuffle and never sorts whole groups.
    """
    order = F.struct(*_cols(order_by))
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in first_columns]
    aggs = []
    if rest:
        aggs.append(F.max_by(F.struct(*rest), order).alias("__last"))
    if first_columns:
        aggs.append(F.min_by(F.struct(*first_columns), order).alias("__first"))
    out = df.groupBy(*keys).agg(*aggs)
    parts = [F.col(k) for k in keys]
    if rest:
        parts += [F.col(f"__last.{c}").alias(c) for c in rest]
    if first_columns:
        parts += [F.col(f"__first.{c}").alias(c) for c in first_columns]
    return out.select(*parts).select(*df.columns)


def resolve_duplicates(df: DataFrame, keys: Sequence[str], order_by: Sequence, mode: str = "last") -> DataFrame:
    """Resolve repeated keys in one load.

    ``mode="last"`` keeps the row that sorts last; ``mode="error"`` fails the
    job when any key repeats, as a single multi-row statement would.
    """
    if mode == "last":
        return last_per_key(df, keys, order_by)
    if mode != "error":
        raise ValueError(f"unknown mode {mode!r}")
    counted = df.withColumn("__n", F.count(F.lit(1)).over(_key_window(keys)))
    # The check sits in a filter, so the optimizer cannot prune it away.
    guard = F.when(F.col("__n") > 1, F.raise_error(F.lit("a key repeats within one load"))).otherwise(F.lit(True))
    return counted.where(guard).drop("__n")


def _key_window(keys):
    from pyspark.sql import Window

    return Window.partitionBy(*keys)
