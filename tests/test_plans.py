"""Physical plan properties: pushdown, pruning, one scan, no slow operators."""

import contextlib
import io

import pytest

from tablier import jobs
from tablier.plans import delivery, payroll, responses, sales, stock
from tablier.sources.tables import read_table, table_path

# Jobs that store their result return the stored table; what matters is the plan of the rows they load.
LOADED = {
    "discount_types_daily": (sales.discount_types_daily, "pos_lines"),
    "load_hourly": (sales.load_hourly, "pos_lines"),
    "crm_orders": (sales.crm_orders, "pos_lines"),
    "delivery_timeline": (delivery.delivery_timeline, "pos_lines"),
    "delivery_backfill": (delivery.delivery_backfill, "pos_lines"),
    "payroll_daily": (payroll.payroll_daily, "payroll_sheet"),
    "batch_lifecycle": (stock.lifecycle, "stock_moves"),
    "responses_to_discount_types": (responses.discount_types_from_responses, "olap_responses"),
    "responses_to_load_hourly": (responses.load_hourly_from_responses, "olap_responses"),
    "responses_to_crm_orders": (responses.crm_orders_from_responses, "olap_responses"),
    "responses_to_delivery_timeline": (responses.delivery_timeline_from_responses, "olap_responses"),
}

PLANNED_JOBS = [
    "agg_channel_split", "discount_types_daily", "load_hourly", "crm_orders", "crm_key_collisions", "order_totals",
    "sales_quality_counts", "missing_sales_days", "weekday_hour_profile", "delivery_timeline", "delivery_backfill",
    "chunked_backfill", "delivery_lateness_daily", "courier_daily_load", "delivery_stage_durations",
    "delivery_time_quantiles", "sheet_grid_scan", "clean_local_dates", "clean_local_numbers", "payroll_daily",
    "payroll_rejected_rows", "margin_with_payroll", "agg_document_rollup", "topk_period_sample", "batch_lifecycle",
    "batch_lifecycle_range_refresh", "discrepancy_summary", "document_span_check", "negative_stock_days",
    "repeated_counts_check", "code_mismatch_check", "clean_product_keys", "clean_blank_labels", "report_payload_scan",
    "responses_to_discount_types", "responses_to_load_hourly", "responses_to_crm_orders",
    "responses_to_delivery_timeline", "crm_customer_summary", "new_customers_monthly",
    "approx_distinct_customers_daily", "order_value_quantiles", "hourly_orders_forecast",
]


def rows_of(spark, base, name):
    if name not in LOADED:
        return getattr(jobs, name)(spark, base)
    build, table = LOADED[name]
    return build(read_table(spark, table_path(base, table)))


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_no_python_rows_no_cartesian(spark, sf0001, name):
    text = plan(rows_of(spark, sf0001, name))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, banned


def test_sales_scan_is_pruned_and_filtered(spark, sf0001):
    text = plan(jobs.agg_channel_split(spark, sf0001))
    scans = [line for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 1
    assert "PushedFilters: [IsNotNull(storned), IsNotNull(deleted_with_writeoff), IsNotNull(order_deleted)" in text
    assert "GreaterThanOrEqual(open_date,2025-01-01)" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "delivery_comment" not in read and "line_id" in read


def test_response_parsing_is_the_only_python(spark, sf0001):
    text = plan(rows_of(spark, sf0001, "responses_to_load_hourly"))
    assert "MapInPandas" in text
    assert "BatchEvalPython" not in text


def test_table_scan_pushes_projection_and_predicate(spark, sf0001):
    text = plan(jobs.warehouse_table_scan(spark, sf0001))
    assert "GreaterThanOrEqual(oper_day,2025-12-01)" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "product_name" not in read and "turnover" in read
