"""Ready-to-run jobs: each reads its tables under one folder and returns a DataFrame.

Every function takes ``(spark, base)`` where ``base`` is the folder holding
the Parquet tables (``<base>/<table>.parquet``). The business period is the
year 2025 and the run clock is pinned to the start of 2026, so a rerun of a
job over the same tables returns the same rows, audit stamps included.

Jobs that load a stored table take its folder as ``table_dir`` and return the
table as the load left it, without the audit columns. Without a folder they
load a new table under the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablier.functions import predicates
from tablier.operators import lifecycle, merge, reconcile, reports, usage
from tablier.schemas import CRM_KEY, DELIVERY_FIELDS, DELIVERY_FIRST_ONLY, DELIVERY_KEY, MARGIN_KEY
from tablier.plans import backfill, customers, delivery, forecast, lateness, management, payroll, reorder, replenishment, responses, sales, stock
from tablier.session import scratch_dir
from tablier.sinks import tables
from tablier.sources.reports import parsed
from tablier.sources.tables import read_table, table_path
from tablier.streaming import changelog

# Run clock of the jobs: the morning after the last business day of 2025.
AS_OF = dt.date(2026, 1, 1)
RUN_TS = dt.datetime(2026, 1, 1, 0, 0, 0)

DISCOUNT_KEY = ["department", "oper_day", "discount_type"]
HOURLY_KEY = ["department", "oper_day", "hour"]


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, table_path(base, name))


def _load(spark: SparkSession, rows: DataFrame, keys: list[str], day: str, name: str, table_dir: str | None, keep_existing=()) -> DataFrame:
    """Upsert ``rows`` into a stored table cut by the month of ``day``, a key column."""
    folder = table_dir or scratch_dir(spark, name)
    tables.upsert(spark, folder, rows, keys, tables.month(day), keep_existing=keep_existing, run_ts=RUN_TS)
    return tables.read_latest(spark, folder).select(*rows.columns)


def _table(spark: SparkSession, base: str, name: str, slice_by: Column, table_dir: str | None) -> str:
    """Folder of a stored table; a new one begins with the rows that ``<base>/<name>.parquet`` holds."""
    folder = table_dir or scratch_dir(spark, name)
    if not tables.is_sliced(spark, folder):
        tables.create(spark, folder, _t(spark, base, name), slice_by)
    return folder


def _into_margin(spark: SparkSession, base: str, rows: DataFrame, table_dir: str | None, merge=sales.merge_margin) -> DataFrame:
    """Merge ``rows`` into the stored margin table, month by month; returns the table."""
    folder = _table(spark, base, "margin_store", tables.month("oper_day"), table_dir)
    tables.update(spark, folder, rows, tables.month("oper_day"), lambda stored, new: merge(stored, new, RUN_TS))
    return tables.read_latest(spark, folder)


def _into_stock(spark: SparkSession, base: str, rows: DataFrame, table_dir: str | None) -> DataFrame:
    """Merge rolled-up postings into the stored stock table, slice by slice of products; returns the table."""
    folder = _table(spark, base, "stock_tx_store", stock.product_slice(), table_dir)
    tables.update(spark, folder, rows, stock.product_slice(), lambda stored, new: stock.merge_stock(stored, new, RUN_TS))
    return tables.read_latest(spark, folder)


# ---------------------------------------------------------------- sales
def margin_daily(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Daily margin of 2025 merged into the stored margin table."""
    return _into_margin(spark, base, sales.margin_report(_t(spark, base, "pos_lines")), table_dir)


def margin_incremental_load(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """The stored margin table after recomputing the restaurant days whose lines landed since they were stored."""
    folder, lines = _table(spark, base, "margin_store", tables.month("oper_day"), table_dir), _t(spark, base, "pos_lines")
    due = scratch_dir(spark, "due-days")
    sales.due_days(lines, tables.read_latest(spark, folder)).write.parquet(due)
    chosen = lines.join(spark.read.parquet(due).withColumnRenamed("oper_day", "open_date"), ["department", "open_date"], "left_semi")
    return _into_margin(spark, base, sales.margin_report(chosen), folder)


def margin_stream_compaction(spark: SparkSession, base: str, table_dir: str | None = None, log_dir: str | None = None) -> DataFrame:
    """The stored margin table with the waiting changes of its log folded in.

    Without a log, a new one begins with the changes in ``<base>/margin_changes.parquet``.
    """
    folder, log = _table(spark, base, "margin_store", tables.month("oper_day"), table_dir), log_dir
    if log is None:
        log = scratch_dir(spark, "margin-log")
        changelog.add_changes(_t(spark, base, "margin_changes"), log)
    changelog.fold(spark, log, lambda changes: _into_margin(spark, base, sales.latest_changes(changes), folder, sales.merge_changes))
    return tables.read_latest(spark, folder)


def agg_channel_split(spark: SparkSession, base: str) -> DataFrame:
    """Daily margin report of 2025 before any merge."""
    return sales.margin_report(_t(spark, base, "pos_lines"))


def discount_types_daily(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Orders, revenue and discount per restaurant, day and discount type."""
    rows = sales.discount_types_daily(_t(spark, base, "pos_lines"))
    return _load(spark, rows, DISCOUNT_KEY, "oper_day", "discount-types", table_dir)


def load_hourly(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Orders, revenue and discount per restaurant, day and opening hour."""
    rows = sales.load_hourly(_t(spark, base, "pos_lines"))
    return _load(spark, rows, HOURLY_KEY, "oper_day", "load-hourly", table_dir)


def crm_orders(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """CRM order rows of 2025 under the four-column key."""
    rows = sales.crm_orders(_t(spark, base, "pos_lines"))
    return _load(spark, rows, CRM_KEY, "close_time", "crm-orders", table_dir)


def crm_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """CRM keys shared by several report rows."""
    return sales.crm_key_collisions(_t(spark, base, "pos_lines"))


def order_totals(spark: SparkSession, base: str) -> DataFrame:
    """One row per order with line counts and valid-line totals."""
    return sales.order_totals(_t(spark, base, "pos_lines"))


def sales_quality_counts(spark: SparkSession, base: str) -> DataFrame:
    """Daily data-quality counts of the landed sales lines."""
    return sales.sales_quality_counts(_t(spark, base, "pos_lines"))


def missing_sales_days(spark: SparkSession, base: str) -> DataFrame:
    """Days of 2025 on which a selling restaurant has no valid line."""
    return sales.missing_sales_days(_t(spark, base, "pos_lines"))


def weekday_hour_profile(spark: SparkSession, base: str) -> DataFrame:
    """Average orders per weekday and hour for each restaurant in 2025."""
    return sales.weekday_hour_profile(_t(spark, base, "pos_lines"))


def sales_lines_curated(spark: SparkSession, base: str, table_dir: str | None = None, aside_dir: str | None = None) -> DataFrame:
    """The clean sales line table; lines without a restaurant or day are written to a table of their own."""
    lines, folder = _t(spark, base, "pos_lines"), table_dir or scratch_dir(spark, "sales-lines")
    tables.write_version(sales.unplaced_lines(lines), aside_dir or scratch_dir(spark, "unplaced-lines"))
    tables.rebuild(spark, folder, lambda: sales.curated_lines(lines))
    return tables.read_latest(spark, folder)


def restaurant_month_report(spark: SparkSession, base: str) -> DataFrame:
    """Sales, customers, deliveries, count errors and labour share per restaurant and month, and for the chain."""
    return management.restaurant_month_report(
        _t(spark, base, "pos_lines"), delivery_lateness_daily(spark, base), discrepancy_summary(spark, base), margin_with_payroll(spark, base)
    )


# ---------------------------------------------------------------- delivery
def _deliveries(spark: SparkSession, base: str) -> DataFrame:
    return delivery.delivery_timeline(_t(spark, base, "pos_lines"))


def delivery_timeline(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Courier delivery records of 2025, one per delivery key."""
    return _load(spark, _deliveries(spark, base), DELIVERY_KEY, "delivery_cooking_finish_time", "deliveries", table_dir, DELIVERY_FIRST_ONLY)


def delivery_backfill(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Courier deliveries of 2025 loaded in 7-day chunks, each committed on its own.

    Run again over the same folder after a stop, it loads only the chunks still missing.
    """
    folder = table_dir or scratch_dir(spark, "delivery-backfill")
    delivery.run_chunked_backfill(spark, _t(spark, base, "pos_lines"), folder, dt.date(2025, 1, 1), dt.date(2025, 12, 31), 7)
    return delivery.read_backfill(spark, folder)


def delivery_backfill_restart(spark: SparkSession, base: str) -> DataFrame:
    """A chunked backfill of 2025 stopped after 27 chunks, then started again."""
    lines = _t(spark, base, "pos_lines")
    table_dir = scratch_dir(spark, "delivery-backfill")
    start, end = dt.date(2025, 1, 1), dt.date(2025, 12, 31)
    delivery.run_chunked_backfill(spark, lines, table_dir, start, end, 7, max_chunks=27)
    delivery.run_chunked_backfill(spark, lines, table_dir, start, end, 7)
    return delivery.read_backfill(spark, table_dir)


def chunked_backfill(spark: SparkSession, base: str) -> DataFrame:
    """The 7-day chunks of 2025 with the number of distinct lines in each."""
    return backfill.chunk_sizes(spark, _t(spark, base, "pos_lines"), dt.date(2025, 1, 1), dt.date(2025, 12, 31), 7)


def delivery_lateness_daily(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries, late deliveries and mean lateness per restaurant and day."""
    return delivery.delivery_lateness_daily(_deliveries(spark, base))


def courier_daily_load(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries and road minutes per courier, restaurant and day."""
    return delivery.courier_daily_load(_deliveries(spark, base))


def delivery_stage_durations(spark: SparkSession, base: str) -> DataFrame:
    """Minutes in each stage of every courier delivery."""
    return delivery.delivery_stage_durations(_deliveries(spark, base))


def delivery_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and p90 of delivery minutes per restaurant and month."""
    return delivery.delivery_time_quantiles(_deliveries(spark, base))


def peak_couriers_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries, couriers and the most couriers at one moment per restaurant and clock hour."""
    return delivery.peak_couriers_hourly(_deliveries(spark, base))


# ---------------------------------------------------------------- payroll
def sheet_grid_scan(spark: SparkSession, base: str) -> DataFrame:
    """Payroll sheet rows by cell position."""
    return payroll.sheet_grid(_t(spark, base, "payroll_sheet"))


def clean_local_dates(spark: SparkSession, base: str) -> DataFrame:
    """Payroll day cells read as dates."""
    return payroll.sheet_dates(_t(spark, base, "payroll_sheet"))


def clean_local_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Payroll amount cells read as numbers."""
    return payroll.sheet_amounts(_t(spark, base, "payroll_sheet"))


def payroll_daily(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Daily payroll and ad spend per restaurant from the whole sheet."""
    rows = payroll.payroll_daily(_t(spark, base, "payroll_sheet"))
    return _load(spark, rows, MARGIN_KEY, "oper_day", "payroll", table_dir)


def payroll_rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    """Payroll sheet rows the daily load does not use, with the reason."""
    return payroll.payroll_rejected_rows(_t(spark, base, "payroll_sheet"))


def margin_with_payroll(spark: SparkSession, base: str) -> DataFrame:
    """Daily sales totals of 2025 beside payroll and ad spend."""
    totals = sales.margin_report(_t(spark, base, "pos_lines"))
    return payroll.margin_with_payroll(totals, payroll.payroll_daily(_t(spark, base, "payroll_sheet")))


# ---------------------------------------------------------------- stock
def agg_document_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Stock postings of 2025 rolled up by document or day."""
    return stock.rollup(_t(spark, base, "stock_moves"))


def stock_transactions(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Stock postings of 2025 merged into the stored stock table."""
    return _into_stock(spark, base, stock.rollup(_t(spark, base, "stock_moves")), table_dir)


def stock_lookback_reload(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """The last seven days before the run date reloaded into the stock table."""
    low, high = predicates.resolve_lookback(AS_OF, 7)
    return _into_stock(spark, base, stock.rollup(_t(spark, base, "stock_moves"), low, high), table_dir)


def topk_period_sample(spark: SparkSession, base: str) -> DataFrame:
    """First ten stored stock rows of the last week of 2025."""
    return stock.stock_sample(_t(spark, base, "stock_tx_store"))


def batch_lifecycle(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """FIFO batch balances for every day of 2025."""
    folder = table_dir or scratch_dir(spark, "batch-balances")
    tables.rebuild(spark, folder, lambda: stock.lifecycle(_t(spark, base, "stock_moves")))
    return tables.read_latest(spark, folder)


def batch_balances_after_counts(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Batch balances for every day of 2025 that restart from each manual count."""
    folder = table_dir or scratch_dir(spark, "counted-balances")
    inputs = _t(spark, base, "stock_moves"), _t(spark, base, "stock_counts")
    tables.rebuild(spark, folder, lambda: lifecycle.balances_after_counts(*inputs, stock.YEAR_START, stock.YEAR_LAST))
    return tables.read_latest(spark, folder)


def batch_lifecycle_range_refresh(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """The stored table of batch balances with July 2025 recomputed."""
    folder = _table(spark, base, "lot_balances", tables.month("snapshot_day"), table_dir)
    stock.refresh_balances(spark, folder, _t(spark, base, "stock_moves"), dt.date(2025, 7, 1), dt.date(2025, 8, 1))
    return tables.read_latest(spark, folder)


def _rebuilt_discrepancies(spark: SparkSession, base: str, table_dir: str | None) -> DataFrame:
    """The discrepancy table after a full rebuild, or as it was if an input table is missing."""
    folder = table_dir or scratch_dir(spark, "discrepancies")
    inputs = ["lot_balances", "stock_counts", "prep_items"]

    def build() -> DataFrame:
        return merge.stamp(reconcile.discrepancies(*[_t(spark, base, n) for n in inputs]), ["created_at", "updated_at"], RUN_TS)

    tables.rebuild(spark, folder, build, requires=[table_path(base, n) for n in inputs])
    return tables.read_latest(spark, folder)


def anchor_discrepancies(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Planned against counted quantities for every counted batch."""
    return _rebuilt_discrepancies(spark, base, table_dir).drop("created_at", "updated_at")


def batch_usage_trace(spark: SparkSession, base: str) -> DataFrame:
    """The production batches that each stock issue was taken from."""
    return usage.batch_usage(_t(spark, base, "stock_moves"))


def replenishment_plan(spark: SparkSession, base: str) -> DataFrame:
    """What each restaurant must order or prepare for the four weeks from December 2025."""
    return replenishment.replenishment_plan(_t(spark, base, "stock_moves"))


def stock_nightly_run(spark: SparkSession, base: str) -> DataFrame:
    """The nightly stock job; returns the rebuilt discrepancy rows."""
    out = stock.run_nightly(
        spark, _t(spark, base, "stock_moves"), _t(spark, base, "stock_tx_store"), _t(spark, base, "stock_counts"),
        _t(spark, base, "prep_items"), scratch_dir(spark, "stock-nightly"), run_ts=RUN_TS,
    )
    out["sample"].show(truncate=False)
    return out["batch_anchor_diff"].drop("created_at", "updated_at")


def discrepancy_summary(spark: SparkSession, base: str) -> DataFrame:
    """Discrepancy counts and totals per restaurant and count day."""
    return stock.discrepancy_summary(anchor_discrepancies(spark, base))


def document_span_check(spark: SparkSession, base: str) -> DataFrame:
    """Stock documents whose postings span several days."""
    return stock.document_span_check(_t(spark, base, "stock_moves"))


def negative_stock_days(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a product's running stock is below zero."""
    return stock.negative_stock_days(_t(spark, base, "stock_moves"))


def repeated_counts_check(spark: SparkSession, base: str) -> DataFrame:
    """Stock counts entered more than once for one batch."""
    return stock.repeated_counts_check(_t(spark, base, "stock_counts"))


def code_mismatch_check(spark: SparkSession, base: str) -> DataFrame:
    """Counts that meet a planned product only after dropping leading zeros."""
    return stock.code_mismatch_check(_t(spark, base, "stock_counts"), _t(spark, base, "lot_balances"))


def clean_product_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every product code of the stock tables with its canonical form."""
    names = ["stock_moves", "stock_tx_store", "lot_balances", "stock_counts", "prep_items"]
    return stock.product_keys(*[_t(spark, base, n) for n in names])


# ---------------------------------------------------------------- report responses
def _responses(spark: SparkSession, base: str, *kinds: str, landed: DataFrame | None = None) -> DataFrame:
    """Landed responses of the given kinds (else all), parsed once; unusable ones are first written to a quarantine table.

    ``landed`` are responses that went through this before.
    """
    if landed is not None:
        return landed
    folder = scratch_dir(spark, "parsed-responses")
    parsed(_t(spark, base, "olap_responses"), kinds).write.parquet(folder)
    rows = spark.read.parquet(folder)
    tables.write_version(responses.quarantine(rows), scratch_dir(spark, "quarantine"))
    return rows


def report_payload_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every record field of every usable landed response."""
    return responses.payload_scan(_responses(spark, base))


def response_refetch_list(spark: SparkSession, base: str) -> DataFrame:
    """Report requests whose latest response is unusable."""
    return responses.refetch_list(_t(spark, base, "olap_responses"))


def clean_business_day(spark: SparkSession, base: str) -> DataFrame:
    """Day texts of report records with their business day."""
    return responses.business_days(_t(spark, base, "olap_responses"))


def clean_measures(spark: SparkSession, base: str) -> DataFrame:
    """Measure fields of report records read as numbers."""
    return responses.measures(_t(spark, base, "olap_responses"))


def clean_hour_labels(spark: SparkSession, base: str) -> DataFrame:
    """Opening-hour labels of sales lines and hourly reports with their hour."""
    return responses.hour_labels(_t(spark, base, "pos_lines"), _t(spark, base, "olap_responses"))


def clean_blank_labels(spark: SparkSession, base: str) -> DataFrame:
    """Distinct discount labels with their cleaned form."""
    return sales.discount_labels(_t(spark, base, "pos_lines"))


def responses_to_margin(spark: SparkSession, base: str, table_dir: str | None = None, landed: DataFrame | None = None) -> DataFrame:
    """Margin responses merged into the stored margin table."""
    rows = responses.margin_updates(_responses(spark, base, *responses.MARGIN_KINDS, landed=landed))
    return _into_margin(spark, base, rows, table_dir, responses.merge_margin_updates)


def responses_to_discount_types(spark: SparkSession, base: str, table_dir: str | None = None, landed: DataFrame | None = None) -> DataFrame:
    """Discount-type responses loaded by key, last record winning."""
    rows = responses.discount_types_from_responses(_responses(spark, base, "discount_types", landed=landed))
    return _load(spark, rows, DISCOUNT_KEY, "oper_day", "discount-types", table_dir)


def responses_to_load_hourly(spark: SparkSession, base: str, table_dir: str | None = None, landed: DataFrame | None = None) -> DataFrame:
    """Hourly responses loaded by key, last record winning."""
    rows = responses.load_hourly_from_responses(_responses(spark, base, "load_hourly", landed=landed))
    return _load(spark, rows, HOURLY_KEY, "oper_day", "load-hourly", table_dir)


def responses_to_crm_orders(spark: SparkSession, base: str, table_dir: str | None = None, landed: DataFrame | None = None) -> DataFrame:
    """CRM responses loaded under the four-column key."""
    rows = responses.crm_orders_from_responses(_responses(spark, base, "crm_sales", landed=landed))
    return _load(spark, rows, CRM_KEY, "close_time", "crm-orders", table_dir)


def responses_to_delivery_timeline(spark: SparkSession, base: str, table_dir: str | None = None, landed: DataFrame | None = None) -> DataFrame:
    """Delivery responses loaded by key; the first load fixes three columns."""
    rows = responses.delivery_timeline_from_responses(_responses(spark, base, "delivery_light", landed=landed))
    return _load(spark, rows, DELIVERY_KEY, "delivery_cooking_finish_time", "deliveries", table_dir, DELIVERY_FIRST_ONLY)


def responses_to_stock_transactions(spark: SparkSession, base: str, table_dir: str | None = None, landed: DataFrame | None = None) -> DataFrame:
    """Stock responses rolled up per response and merged into the stored stock table."""
    return _into_stock(spark, base, responses.stock_updates(_responses(spark, base, "stock_tx", landed=landed)), table_dir)


# Tables fed by report responses: the job that loads each, the kinds of reports and the measure of its control total.
RESPONSE_TABLES = {
    "margin": (responses_to_margin, tuple(responses.MARGIN_KINDS), "revenue"),
    "discount_types": (responses_to_discount_types, ("discount_types",), "revenue"),
    "load_hourly": (responses_to_load_hourly, ("load_hourly",), "revenue"),
    "crm_sales": (responses_to_crm_orders, ("crm_sales",), "dish_sum_int"),
    "delivery_light": (responses_to_delivery_timeline, ("delivery_light",), None),
    "stock_tx": (responses_to_stock_transactions, ("stock_tx",), "turnover"),
}


def reports_nightly_run(spark: SparkSession, base: str, tables_dir: str | None = None) -> DataFrame:
    """Load all landed responses into the six tables they feed; one row per table with what was used and stored.

    The tables are folders under ``tables_dir``, named as in the result's ``target``.
    """
    root = (tables_dir or scratch_dir(spark, "report-tables")).rstrip("/")
    landed, report = _responses(spark, base), []
    _table(spark, base, "margin_store", tables.month("oper_day"), f"{root}/margin")
    _table(spark, base, "stock_tx_store", stock.product_slice(), f"{root}/stock_tx")
    for target, (load, kinds, measure) in RESPONSE_TABLES.items():
        folder = f"{root}/{target}"
        before = tables.read_latest(spark, folder).count() if tables.is_sliced(spark, folder) else 0
        after = load(spark, base, folder, landed.where(F.col("report_kind").isin(*kinds)))
        total = F.coalesce(F.sum(measure), F.lit(0)) if measure else F.lit(None)
        stored = after.agg(F.count(F.lit(1)), total.cast("decimal(28,4)")).first()
        report.append((target, *responses.usage(landed, kinds), before, *stored))
    kind = "target string, responses bigint, quarantined bigint, without_data bigint, rows_before bigint, rows_after bigint, control_total decimal(28,4)"
    return spark.createDataFrame(report, kind)


# ---------------------------------------------------------------- customers
def crm_customer_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per customer phone: orders, revenue, first and last day, restaurants."""
    return customers.customer_summary(_t(spark, base, "pos_lines"))


def new_customers_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Customers and first-time customers per restaurant and month."""
    return customers.new_customers_monthly(_t(spark, base, "pos_lines"))


def approx_distinct_customers_daily(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct customer phones per restaurant and day of 2025."""
    return customers.approx_distinct_customers_daily(_t(spark, base, "pos_lines"))


def order_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and p90 of order value per restaurant."""
    return customers.order_value_quantiles(sales.order_totals(_t(spark, base, "pos_lines")))


def customer_identity_groups(spark: SparkSession, base: str) -> DataFrame:
    """Phones and e-mails grouped by shared delivery orders, transitively."""
    return customers.identity_groups(spark, _t(spark, base, "pos_lines"))


def customer_master(spark: SparkSession, base: str) -> DataFrame:
    """One record per customer: name, address, phones, e-mails and order history."""
    return customers.customer_master(_t(spark, base, "pos_lines"))


# ---------------------------------------------------------------- forecasts and models
def hourly_orders_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Orders per restaurant, day and hour forecast for December 2025."""
    return forecast.hourly_orders_forecast(_t(spark, base, "pos_lines"))


def customer_reorder_model(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each phone known before December 2025 orders again in December."""
    return reorder.reorder_probability(_t(spark, base, "pos_lines"))


def late_delivery_model(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each delivery from November 2025 on arrives late."""
    return lateness.late_delivery_model(_deliveries(spark, base))


def stock_store_drift(spark: SparkSession, base: str) -> DataFrame:
    """Stored stock rows of 2025 that a full reload of the year would change."""
    return stock.stock_store_drift(_t(spark, base, "stock_moves"), _t(spark, base, "stock_tx_store"))


# ---------------------------------------------------------------- single operators on the tables
# Each job below runs one building block over the tables, as the pipelines use it.
def warehouse_table_scan(spark: SparkSession, base: str) -> DataFrame:
    """Stored stock rows of December 2025 with a projection, read with both pushed into the scan."""
    return read_table(
        spark, table_path(base, "stock_tx_store"),
        ["department", "product_num", "document", "transaction_type", "oper_day", "turnover"],
        (F.col("oper_day") >= F.lit(dt.date(2025, 12, 1))) & (F.col("oper_day") < F.lit(dt.date(2026, 1, 1))),
    )


def upsert_by_key(spark: SparkSession, base: str) -> DataFrame:
    """The 2025 margin report upserted into the stored margin table, every column overwritten (NULL too)."""
    report = sales.margin_report(_t(spark, base, "pos_lines"))
    return sales.load_into(_t(spark, base, "margin_store"), report, ["department", "oper_day"], RUN_TS)


def upsert_insert_only_columns(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries of July-December merged into a table first loaded with January-July.

    Opening time, opening day and region of keys already stored keep their first value.
    """
    lines = _t(spark, base, "pos_lines")
    store = delivery.delivery_timeline(lines, dt.date(2025, 1, 1), dt.date(2025, 7, 31))
    store = store.withColumn("updated_at", _lit_ts(dt.datetime(2025, 8, 1)))
    return delivery.delivery_timeline(lines, dt.date(2025, 7, 1), dt.date(2025, 12, 31), store=store, run_ts=RUN_TS)


def upsert_column_group(spark: SparkSession, base: str) -> DataFrame:
    """Only the courier columns of the 2025 report merged into the stored margin table.

    New keys get 0 totals and NULL pickup columns; stored totals and pickup columns stay.
    """
    return merge.merge_by_key(
        _t(spark, base, "margin_store"),
        sales.margin_report(_t(spark, base, "pos_lines")).select(
            "department", "oper_day", "revenue_courier", "discount_courier", "product_cost_courier"
        ).where("revenue_courier IS NOT NULL"),
        ["department", "oper_day"],
        insert_defaults={"revenue": 0, "discount": 0, "product_cost": 0},
        stamp_column="updated_at",
        run_ts=RUN_TS,
    )


def upsert_routed_keys(spark: SparkSession, base: str) -> DataFrame:
    """Stock rows merged by document key or by day key (the stock load's merge)."""
    return stock_transactions(spark, base)


def dedupe_last_wins(spark: SparkSession, base: str) -> DataFrame:
    """CRM report rows reduced to one per store key, the row sorting last winning."""
    return crm_orders(spark, base)


def audit_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """The 2025 discount-type report stamped with the load time."""
    return merge.stamp(sales.discount_types_daily(_t(spark, base, "pos_lines")), ["updated_at"], RUN_TS)


def rebuild_table(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """The discrepancy table rebuilt in full, stamped with created_at and updated_at."""
    return _rebuilt_discrepancies(spark, base, table_dir)


def refresh_date_range(spark: SparkSession, base: str) -> DataFrame:
    """Stored batch balances with one month of snapshot days recomputed."""
    return batch_lifecycle_range_refresh(spark, base)


def adapt_target_column(spark: SparkSession, base: str) -> DataFrame:
    """The 2025 stock rollup with its quantity renamed to the stored table's quantity column."""
    return stock.conform(stock.rollup(_t(spark, base, "stock_moves")), _t(spark, base, "stock_tx_store"))


def filter_date_range(spark: SparkSession, base: str) -> DataFrame:
    """Sales lines of a closed period, 2025-03-01 to 2025-03-31 both included."""
    return predicates.in_period(_t(spark, base, "pos_lines"), "open_date", dt.date(2025, 3, 1), dt.date(2025, 3, 31), True, True)


def filter_lookback_period(spark: SparkSession, base: str) -> DataFrame:
    """Stock postings of the seven days before the run date (no explicit dates given)."""
    return predicates.lookback(_t(spark, base, "stock_moves"), "filter_day", AS_OF, 7)


def filter_include_values(spark: SparkSession, base: str) -> DataFrame:
    """Sales lines of the listed restaurants."""
    return predicates.include(_t(spark, base, "pos_lines"), "department", ["Фуд-холл Северный"])


def filter_exclude_values(spark: SparkSession, base: str) -> DataFrame:
    """Sales lines whose courier is neither NULL nor the pickup label."""
    return predicates.exclude(_t(spark, base, "pos_lines"), "delivery_courier", [None, "Самовывоз"])


def filter_valid_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales lines that are neither reversed nor deleted."""
    return predicates.valid_sales(_t(spark, base, "pos_lines"))


def filter_required_keys(spark: SparkSession, base: str) -> DataFrame:
    """Sales lines with a non-empty restaurant and a business day."""
    return predicates.require(_t(spark, base, "pos_lines"), ["department", "open_date"])


def split_by_document(spark: SparkSession, base: str) -> DataFrame:
    """Stock postings with empty documents as NULL and a flag for having one."""
    with_doc, without = predicates.split_on_presence(_t(spark, base, "stock_moves"), "document")
    return with_doc.withColumn("has_document", F.lit(True)).unionByName(without.withColumn("has_document", F.lit(False)))


def filter_nonzero(spark: SparkSession, base: str) -> DataFrame:
    """Plan-against-count rows where plan or fact is not zero."""
    return anchor_discrepancies(spark, base)


def project_rename(spark: SparkSession, base: str) -> DataFrame:
    """Sales lines projected to the delivery report's seventeen columns."""
    return _t(spark, base, "pos_lines").select(*DELIVERY_FIELDS)


def project_variance(spark: SparkSession, base: str) -> DataFrame:
    """Plan and fact side by side with missing sides as 0 and their difference."""
    return anchor_discrepancies(spark, base)


def join_scope_semi(spark: SparkSession, base: str) -> DataFrame:
    """Stored balances of every counted (restaurant, day, product), all their batches."""
    return reconcile.in_scope(_t(spark, base, "lot_balances"), _t(spark, base, "stock_counts"))


def join_plan_fact_full(spark: SparkSession, base: str) -> DataFrame:
    """Balances of counted products and counts aligned by a full outer join on the batch."""
    plan = reconcile.in_scope(_t(spark, base, "lot_balances"), _t(spark, base, "stock_counts")).select(
        "department", "product_num", F.col("snapshot_day").alias("anchor_day"), "production_day", "qty_closing"
    )
    fact = _t(spark, base, "stock_counts").select("department", "product_num", "anchor_day", "production_day", "count_id", "qty_fact")
    return reconcile.align(plan, fact)


def join_canonical_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Stock counts with the product list's name, matched on the canonical code."""
    counts = _t(spark, base, "stock_counts").select("count_id", "department", "product_num", "product_name")
    named = reconcile.lookup_name(counts, _t(spark, base, "prep_items"))
    return named.select("count_id", "department", "product_num", F.coalesce("product_name", "__list_name").alias("product_name"))


def agg_grouped_report(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, discount and cost of valid 2025 lines per restaurant and order type."""
    counted = sales.counted_lines(_t(spark, base, "pos_lines"), sales.YEAR_START, sales.YEAR_END)
    return reports.line_report(
        counted, ["department", "order_type"],
        {"revenue": "dish_sum_int", "discount": "discount_sum", "product_cost": "product_cost"},
    )


def agg_distinct_orders(spark: SparkSession, base: str) -> DataFrame:
    """Distinct orders and revenue of valid 2025 lines per restaurant and day."""
    counted = sales.counted_lines(_t(spark, base, "pos_lines"), sales.YEAR_START, sales.YEAR_END)
    return reports.line_report(
        counted.withColumnRenamed("open_date", "oper_day"), ["department", "oper_day"],
        {"revenue": "dish_sum_int"}, order_key="order_id", orders_as="orders_count",
    )


def agg_distinct_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Distinct courier delivery records of 2025 (a report with no measures)."""
    return reports.distinct_dimensions(delivery.delivery_records(_t(spark, base, "pos_lines")), list(DELIVERY_FIELDS))


def agg_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each input of the discrepancy rebuild; no counts means no rebuild."""
    parts = [_t(spark, base, n).select(F.lit(n).alias("table_name")) for n in ("lot_balances", "stock_counts", "prep_items")]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))


def _lit_ts(value):
    return F.lit(value).cast("timestamp_ntz")


def margin_store_drift(spark: SparkSession, base: str) -> DataFrame:
    """Stored margin rows of 2025 that a reload of the sales lines would change."""
    return sales.margin_store_drift(_t(spark, base, "pos_lines"), _t(spark, base, "margin_store"))
