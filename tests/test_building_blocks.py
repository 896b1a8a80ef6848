import pytest

from tablier import jobs

BLOCKS = [
    "warehouse_table_scan", "upsert_by_key", "upsert_column_group", "upsert_routed_keys", "dedupe_last_wins",
    "audit_timestamps", "rebuild_table", "refresh_date_range", "adapt_target_column", "filter_date_range",
    "filter_lookback_period", "filter_include_values", "filter_exclude_values", "filter_valid_sales",
    "filter_required_keys", "split_by_document", "filter_nonzero", "project_rename", "project_variance",
    "join_scope_semi", "join_plan_fact_full", "join_canonical_lookup", "agg_grouped_report", "agg_distinct_orders",
    "agg_distinct_dimensions", "agg_row_count",
]


def test_insert_only_columns_keep_first_load(spark, sf001):
    from pyspark.sql import functions as F

    merged = jobs.upsert_insert_only_columns(spark, sf001)
    h1 = jobs.delivery.delivery_timeline(spark.read.parquet(f"{sf001}/pos_lines.parquet"), jobs.dt.date(2025, 1, 1), jobs.dt.date(2025, 7, 31))
    keys = ["department", "delivery_cooking_finish_time", "delivery_number"]
    first = h1.select(*keys, *[F.col(c).alias(f"h1_{c}") for c in ("open_time", "open_date", "delivery_region")])
    joined = merged.join(first, [merged[k].eqNullSafe(first[k]) for k in keys])
    assert joined.count() == h1.count()
    assert joined.where(
        ~F.col("open_time").eqNullSafe(F.col("h1_open_time")) | ~F.col("delivery_region").eqNullSafe(F.col("h1_delivery_region"))
    ).count() == 0
