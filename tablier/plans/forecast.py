"""Forecast of orders per restaurant, day and hour.

The prediction for a December cell is the median of the actual orders of the
same restaurant, weekday and hour since the start of the year or the
restaurant's first day, zero-order hours included. Recent weeks count more.
The median is robust to holiday spikes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablier.plans.sales import counted_lines


def hourly_orders(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct orders per (department, oper_day, hour of opening) in ``[start, end)``."""
    counted = counted_lines(lines, start, end)
    cells = counted.select("department", F.col("open_date").alias("oper_day"), F.hour("open_time").alias("hour"), "order_id").distinct()
    return cells.groupBy("department", "oper_day", "hour").agg(F.count(F.lit(1)).alias("orders"))


def _grid(departments: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every (department, day, hour) of ``[first, last]``, generated per department."""
    return departments.select(
        "department",
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("oper_day"),
    ).select("department", "oper_day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))


def hourly_orders_forecast(
    lines: DataFrame,
    forecast_start: dt.date = dt.date(2025, 12, 1),
    forecast_end: dt.date = dt.date(2025, 12, 31),
    half_life_weeks: float = 8,
) -> DataFrame:
    """Predicted orders for every hour of ``[forecast_start, forecast_end]``.

    Restaurants are those with valid lines in the month before the forecast.
    All days of the year before ``forecast_start`` are used; one that lies
    ``half_life_weeks`` further back counts half as much.
    """
    hist_start = (forecast_start - dt.timedelta(days=1)).replace(month=1, day=1)
    prev_month = (forecast_start.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    active = counted_lines(lines, prev_month, forecast_start).select("department").distinct()
    actual = hourly_orders(lines, hist_start, forecast_start)
    opened = actual.groupBy("department").agg(F.min("oper_day").alias("opened"))
    history = (
        _grid(active, hist_start, forecast_start - dt.timedelta(days=1))
        .join(opened, "department").where("oper_day >= opened")
        .join(actual, ["department", "oper_day", "hour"], "left")
    )
    weeks = F.floor(F.datediff(F.lit(forecast_start), "oper_day") / 7)
    weight = F.ceil(1000 * F.pow(F.lit(0.5), weeks / half_life_weeks))
    slots = history.groupBy("department", F.dayofweek("oper_day").alias("__dow"), "hour").agg(
        F.percentile(F.coalesce(F.col("orders"), F.lit(0)), 0.5, weight).alias("predicted_orders")
    )
    target = _grid(active, forecast_start, forecast_end).withColumn("__dow", F.dayofweek("oper_day"))
    out = target.join(slots, ["department", "__dow", "hour"], "left")
    return out.select(
        "department", "oper_day", F.col("hour").cast("int").alias("hour"),
        F.greatest(F.coalesce(F.col("predicted_orders"), F.lit(0.0)), F.lit(0.0)).cast("double").alias("predicted_orders"),
    )
