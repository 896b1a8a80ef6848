"""Cutting an inclusive date range into fixed-size chunks for backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_chunk_days(days: int | None) -> int:
    """A chunk size of 0 or less (or none) means 7 days."""
    return 7 if not days or days <= 0 else int(days)


def chunk_plan(start: dt.date, end: dt.date, days: int | None = 7) -> list[tuple[int, dt.date, dt.date]]:
    """Chunks ``(k, first_day, last_day)`` of ``[start, end]`` counted from ``start``.

    The last chunk is clipped to ``end``; a reversed range has no chunks.
    The list has one entry per chunk, never per row.
    """
    size = normalize_chunk_days(days)
    count = (end - start).days // size + 1
    firsts = [start + dt.timedelta(days=size * k) for k in range(count)]
    return [(k, day, min(end, day + dt.timedelta(days=size - 1))) for k, day in enumerate(firsts)]


def chunk_number(day: str | Column, start: dt.date, days: int | None = 7) -> Column:
    """0-based chunk of a day column, counted in ``days``-day steps from ``start``."""
    n = normalize_chunk_days(days)
    d = F.col(day) if isinstance(day, str) else day
    return F.floor(F.datediff(d, F.lit(start)) / F.lit(n)).cast("int")


def assign_chunks(df, day: str, start: dt.date, end: dt.date, days: int | None = 7):
    """Rows of ``[start, end]`` with their ``chunk_no``, ``chunk_start`` and ``chunk_end``."""
    n = normalize_chunk_days(days)
    inside = df.where((F.col(day) >= F.lit(start)) & (F.col(day) <= F.lit(end)))
    k = chunk_number(day, start, n)
    first = F.date_add(F.lit(start), (k * F.lit(n)).cast("int"))
    return inside.select(
        "*",
        k.alias("chunk_no"),
        first.alias("chunk_start"),
        F.least(F.date_add(first, n - 1), F.lit(end)).alias("chunk_end"),
    )
