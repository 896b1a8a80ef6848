"""Sizing a chunked backfill before running it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablier.sources.chunks import assign_chunks, chunk_plan


def chunk_sizes(spark: SparkSession, lines: DataFrame, start: dt.date, end: dt.date, days: int = 7) -> DataFrame:
    """One row per chunk of ``[start, end]`` with the distinct lines it would load.

    Every line counts whatever its flags; lines without a day fall in no chunk.
    The chunk list comes from the range alone (one row per chunk), and the
    counts from one aggregation over the lines.
    """
    plan = spark.createDataFrame(chunk_plan(start, end, days), "chunk_no int, chunk_start date, chunk_end date")
    counts = (
        assign_chunks(lines.select("line_id", "open_date"), "open_date", start, end, days)
        .groupBy("chunk_no")
        .agg(F.count_distinct("line_id").alias("line_count"))
    )
    return (
        plan.join(counts, "chunk_no", "left")
        .select("chunk_no", "chunk_start", "chunk_end", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))
    )
