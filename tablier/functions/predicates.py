"""Row filters: periods, value lists, validity flags and required keys.

Each takes and returns a DataFrame. They are plain ``where`` clauses, so
Catalyst pushes them into the Parquet scan where the column allows it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablier.schemas import NOT_DELETED, NOT_STORNED


def _day(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def period_condition(column: str, start, end, include_low: bool = True, include_high: bool = False) -> Column:
    """Condition for a date column between two days with separate inclusion flags."""
    c = F.col(column)
    low = c >= _day(start) if include_low else c > _day(start)
    high = c <= _day(end) if include_high else c < _day(end)
    return low & high


def in_period(df: DataFrame, column: str, start, end, include_low: bool = True, include_high: bool = False) -> DataFrame:
    """Keep rows whose ``column`` lies in the period (half-open by default)."""
    return df.where(period_condition(column, start, end, include_low, include_high))


def resolve_lookback(as_of, days: int, start=None, end=None, include_today: bool = False):
    """The period an incremental run reloads.

    Explicit dates are used only when both are given; otherwise the ``days``
    days before ``as_of``, with ``as_of`` itself only if ``include_today``.
    Returns ``(start, end)`` for a half-open period.
    """
    if start is not None and end is not None:
        return _as_date(start), _as_date(end)
    as_of = _as_date(as_of)
    last = as_of + dt.timedelta(days=1) if include_today else as_of
    return as_of - dt.timedelta(days=days), last


def lookback(df: DataFrame, column: str, as_of, days: int = 7, start=None, end=None, include_today: bool = False) -> DataFrame:
    """Keep the rows of the resolved lookback period (see ``resolve_lookback``)."""
    low, high = resolve_lookback(as_of, days, start, end, include_today)
    return in_period(df, column, low, high)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def include(df: DataFrame, column: str, values: Iterable | None) -> DataFrame:
    """Keep rows whose value is listed. ``None`` or an empty list keeps all."""
    values = list(values or [])
    if not values:
        return df
    return df.where(F.col(column).isin(values))


def exclude(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Drop rows whose value is listed; ``None`` in the list drops NULL rows."""
    values = list(values)
    non_null = [v for v in values if v is not None]
    c = F.col(column)
    keep = ~c.isin(non_null) if non_null else F.lit(True)
    if None in values:
        return df.where(c.isNotNull() & keep)
    return df.where(c.isNull() | keep)


def valid_sales_condition() -> Column:
    """A sales line counts when it is neither reversed nor deleted."""
    return (
        (F.col("storned") == NOT_STORNED)
        & (F.col("deleted_with_writeoff") == NOT_DELETED)
        & (F.col("order_deleted") == NOT_DELETED)
    )


def valid_sales(df: DataFrame) -> DataFrame:
    """Keep sales lines that are not reversed, not deleted, order not deleted."""
    return df.where(valid_sales_condition())


def require(df: DataFrame, columns: Sequence[str], allow_empty: bool = False) -> DataFrame:
    """Drop rows with a NULL (and, unless ``allow_empty``, empty) key part."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if not allow_empty:
            cond = cond & (F.col(c).cast("string") != "")
    return df.where(cond)


def split_on_presence(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split rows on whether ``column`` holds a value; empty text counts as none.

    Returns ``(with_value, without_value)``; the second has the column as NULL.
    White space alone is a value.
    """
    norm = df.withColumn(column, F.nullif(F.col(column), F.lit("")))
    return norm.where(F.col(column).isNotNull()), norm.where(F.col(column).isNull())


def any_nonzero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where at least one of ``columns`` is not zero."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | (F.col(c) != 0)
    return df.where(cond)
