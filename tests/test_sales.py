import pytest
from tablier.plans import oracles, sales
from tests.oracle import compare

SALES_JOBS = [
    "margin_daily", "agg_channel_split", "discount_types_daily", "load_hourly", "crm_orders",
    "crm_key_collisions", "order_totals", "sales_quality_counts", "missing_sales_days", "weekday_hour_profile",
    "margin_store_drift", "margin_incremental_load", "margin_stream_compaction",
]


def test_more_lines_are_grouped_in_more_tasks(spark, sf001, monkeypatch):
    lines = spark.read.parquet(f"{sf001}/pos_lines.parquet")
    monkeypatch.setattr(sales, "LINES_PER_TASK", lines.count() // 40)
    assert sales.crm_report_rows(lines).rdd.getNumPartitions() >= 40
    compare(sales.crm_orders(lines), oracles.sql("crm_orders"), sf001)
