import pytest
from pyspark.sql import functions as F

from tablier import jobs

DELIVERY_JOBS = [
    "delivery_timeline", "delivery_backfill", "delivery_lateness_daily", "courier_daily_load",
    "delivery_stage_durations", "chunked_backfill", "peak_couriers_hourly",
]


def test_delivery_quantiles_within_rank_error(spark, sf001):
    from tablier.functions.cleaning import minutes_between

    q = jobs.delivery_time_quantiles(spark, sf001).collect()
    d = jobs.delivery_timeline(spark, sf001).where(F.col("delivery_actual_time").isNotNull()).select(
        "department", F.trunc("open_date", "month").alias("month"),
        minutes_between("delivery_actual_time", "open_time").alias("m"),
    ).collect()
    groups = {}
    for r in d:
        groups.setdefault((r.department, r.month), []).append(r.m)
    assert len(q) == len(groups)
    for r in q:
        vals = groups[(r.department, r.month)]
        assert r.deliveries == len(vals)
        n = len(vals)
        for qq, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(1 for x in vals if x < v) / n
            at_most = sum(1 for x in vals if x <= v) / n
            assert below <= qq + 0.01 and at_most >= qq - 0.01


def test_backfill_ignores_a_half_written_chunk(spark, sf0001, tmp_path):
    import datetime as dt
    import os

    from tablier.plans import delivery

    lines = spark.read.parquet(os.path.join(sf0001, "pos_lines.parquet"))
    table = str(tmp_path / "deliveries")
    start, end = dt.date(2025, 1, 1), dt.date(2025, 3, 31)
    assert delivery.run_chunked_backfill(spark, lines, table, start, end, 7, max_chunks=2) == [0, 1]
    # A chunk whose job stopped before committing: files present, no _SUCCESS marker.
    broken = tmp_path / "deliveries" / "chunk_no=2" / "run=stopped"
    spark.range(3).write.parquet(str(broken))
    os.remove(broken / "_SUCCESS")
    assert delivery.committed_chunks(spark, table) == [0, 1]
    rest = delivery.run_chunked_backfill(spark, lines, table, start, end, 7)
    assert rest == list(range(2, 13))
    got = delivery.read_backfill(spark, table)
    want = delivery.delivery_backfill(lines, start, end, 7)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_backfill_keeps_chunks_before_a_failed_period(spark, sf0001, tmp_path):
    import datetime as dt
    import os

    from tablier.plans import delivery

    lines = spark.read.parquet(os.path.join(sf0001, "pos_lines.parquet"))
    day = F.when(F.col("open_date") >= "2025-02-20", F.raise_error(F.lit("unreadable"))).otherwise(F.col("delivery_comment"))
    table, start, end = str(tmp_path / "deliveries"), dt.date(2025, 1, 1), dt.date(2025, 3, 31)
    with pytest.raises(Exception, match="unreadable"):
        delivery.run_chunked_backfill(spark, lines.withColumn("delivery_comment", day), table, start, end, staged_chunks=3)
    kept = delivery.committed_chunks(spark, table)
    assert kept == list(range(6))
    assert delivery.run_chunked_backfill(spark, lines, table, start, end) == list(range(6, 13))
    got, want = delivery.read_backfill(spark, table), delivery.delivery_backfill(lines, start, end, 7)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_backfill_of_a_reversed_range_is_empty(spark, sf0001, tmp_path):
    import datetime as dt
    import os

    from tablier.plans import delivery

    lines = spark.read.parquet(os.path.join(sf0001, "pos_lines.parquet"))
    assert delivery.run_chunked_backfill(spark, lines, str(tmp_path), dt.date(2025, 3, 1), dt.date(2025, 1, 1)) == []
    got = delivery.read_backfill(spark, str(tmp_path))
    assert got.count() == 0 and "delivery_courier" in got.columns
