"""First rows of a period, as a load check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablier.functions.predicates import in_period


def period_sample(
    df: DataFrame,
    day: str,
    start,
    end,
    order: Sequence[str],
    columns: Sequence[str],
    n: int = 10,
) -> DataFrame:
    """The first ``n`` rows of ``[start, end)`` sorted by ``order`` (NULL last).

    Spark plans ``orderBy().limit()`` as a top-k per partition plus one small
    merge, so the table is never sorted in full. ``rank`` is the 1-based position.
    """
    sort = [F.col(c).asc_nulls_last() for c in order]
    top = in_period(df, day, start, end).orderBy(*sort).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*sort)).cast("int"))
    return ranked.select("rank", *columns)
