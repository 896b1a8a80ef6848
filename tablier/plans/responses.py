"""Loading landed report responses into the reporting tables.

Responses apply in order of ``fetched_at``, then ``response_id``; records in
list order. Instead of replaying them one by one, each job keeps per key the
record that would be applied last (or first, for insert-only columns), which
gives the same table in one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablier.functions.cleaning import (
    business_day, discount_label, hour_label, integer_text, measure_amount, timestamp_text,
)
from tablier.operators.dedupe import last_per_key
from tablier.operators.merge import merge_by_key
from tablier.schemas import (
    MONEY,
    CRM_COLUMNS, CRM_KEY, DELIVERY_COLUMNS, DELIVERY_FIRST_ONLY, DELIVERY_KEY, MARGIN_COURIER, MARGIN_KEY,
    MARGIN_PICKUP, MARGIN_TOTAL,
)
from tablier.sources.reports import classify_responses, column_name, parsed, scan_fields, scan_records

APPLY_ORDER = ["fetched_at", "response_id", "record_no"]
MEASURE_FIELDS = ("DishSumInt", "DiscountSum", "ProductCostBase.ProductCost", "Amount.StoreInOutTyped")
COUNT_FIELDS = ("UniqOrderId.OrdersCount",)

MARGIN_KINDS = {"margin_total": MARGIN_TOTAL, "margin_courier": MARGIN_COURIER, "margin_pickup": MARGIN_PICKUP}


def _nonblank(c):
    return F.col(c).isNotNull() & (F.col(c) != "")


def payload_scan(responses: DataFrame) -> DataFrame:
    """One row per record field of every usable response (nothing deduplicated)."""
    return scan_fields(responses).select("response_id", "report_kind", "record_no", "field", "value")


def quarantine(responses: DataFrame) -> DataFrame:
    """Responses set aside: error status or unreadable body, with the reason."""
    return parsed(responses).where(F.col("reason").isin("status", "unreadable")).select("response_id", "report_kind", "http_status", "reason")


def usage(parsed_responses: DataFrame, kinds: Sequence[str]) -> tuple[int, int, int]:
    """Responses of some kinds, how many of them are set aside, and how many of the others have no records."""
    own = parsed_responses.where(F.col("record_no").isNull() & F.col("report_kind").isin(*kinds))
    unusable = F.coalesce(F.col("reason").isin("status", "unreadable"), F.lit(False))
    return tuple(own.agg(F.count(F.lit(1)), F.count(F.when(unusable, 1)), F.count(F.when(~unusable & (F.coalesce("records", F.lit(0)) == 0), 1))).first())


def refetch_list(responses: DataFrame) -> DataFrame:
    """Requests whose latest response is unusable, with that response and why."""
    c = classify_responses(responses)
    req = ["report_kind", "period_from", "period_to", "include_high"]
    latest = last_per_key(c.select(*req, "fetched_at", "response_id", "http_status", "reason"), req, ["fetched_at", "response_id"])
    return latest.where(F.col("reason").isNotNull()).select(*req, "response_id", "http_status", "reason")


def business_days(responses: DataFrame) -> DataFrame:
    """Distinct day texts of usable records with the business day they mean."""
    f = scan_fields(responses, fields=["OpenDate.Typed", "DateTime.DateTyped"])
    texts = f.where(F.col("value").isNotNull()).select(F.col("value").alias("day_text")).distinct()
    return texts.select("day_text", business_day("day_text").alias("day"))


def measures(responses: DataFrame) -> DataFrame:
    """Measure fields of usable records read as numbers; other text fails the job."""
    f = scan_fields(responses, fields=[*MEASURE_FIELDS, *COUNT_FIELDS])
    is_count = F.col("field").isin(list(COUNT_FIELDS))
    amount = F.when(is_count, measure_amount("value", count=True)).otherwise(measure_amount("value"))
    return f.select("response_id", "record_no", "field", F.col("value").alias("value_text"), amount.alias("amount"))


def hour_labels(lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct opening-hour labels of sales lines and hourly reports with their hour."""
    f = scan_fields(responses, kinds=["load_hourly"], fields=["HourOpen"]).select(F.col("value").alias("hour_label"))
    labels = lines.select(F.col("hour_open").alias("hour_label")).unionByName(f).where(F.col("hour_label").isNotNull()).distinct()
    return labels.select("hour_label", hour_label("hour_label").alias("hour"))


def margin_updates(responses: DataFrame) -> DataFrame:
    """Margin figures that the responses give: one row per key, with a flag for each kind that has any."""
    recs = scan_records(responses, list(MARGIN_KINDS), ["Department", "OpenDate.Typed", "DishSumInt", "DiscountSum", "ProductCostBase.ProductCost"])
    recs = recs.where(_nonblank("Department") & _nonblank("OpenDate_Typed")).select(
        F.col("Department").alias("department"), business_day("OpenDate_Typed").alias("oper_day"), "report_kind", *APPLY_ORDER,
        measure_amount("DishSumInt").alias("m0"), measure_amount("DiscountSum").alias("m1"),
        measure_amount("ProductCostBase_ProductCost").alias("m2"),
    )
    last = last_per_key(recs, ["department", "oper_day", "report_kind"], APPLY_ORDER)
    aggs = []
    for kind, cols in MARGIN_KINDS.items():
        hit = F.col("report_kind") == kind
        aggs += [F.max(hit).alias(f"has_{kind}"), *[F.max(F.when(hit, F.col(f"m{i}"))).alias(c) for i, c in enumerate(cols)]]
    return last.groupBy(*MARGIN_KEY).agg(*aggs)


def merge_margin_updates(store: DataFrame, updates: DataFrame, run_ts=None) -> DataFrame:
    """Merge ``margin_updates`` into the stored margin table.

    Each kind overwrites only its own three columns. A key first created by
    a channel gets 0 totals and NULL for the other channel.
    """
    guards = {c: f"has_{kind}" for kind, cols in MARGIN_KINDS.items() for c in cols}
    return merge_by_key(
        store, updates, MARGIN_KEY, guarded=guards, insert_defaults=dict.fromkeys(MARGIN_TOTAL, 0), stamp_column="updated_at", run_ts=run_ts
    )


def discount_types_from_responses(responses: DataFrame) -> DataFrame:
    """Discount-type records, the last record of each key giving all values."""
    recs = scan_records(responses, ["discount_types"], ["Department", "OpenDate.Typed", "OrderDiscount.Type", "UniqOrderId.OrdersCount", "DishSumInt", "DiscountSum"])
    recs = recs.where(_nonblank("Department") & _nonblank("OpenDate_Typed")).select(
        F.col("Department").alias("department"), business_day("OpenDate_Typed").alias("oper_day"),
        discount_label("OrderDiscount_Type").alias("discount_type"),
        measure_amount("UniqOrderId_OrdersCount", count=True).cast("bigint").alias("orders_count"),
        measure_amount("DishSumInt").alias("revenue"), measure_amount("DiscountSum").alias("discount_sum"), *APPLY_ORDER,
    )
    return last_per_key(recs, ["department", "oper_day", "discount_type"], APPLY_ORDER).drop(*APPLY_ORDER)


def load_hourly_from_responses(responses: DataFrame) -> DataFrame:
    """Hourly records; summary labels such as ``12 всего`` share the hour's key."""
    recs = scan_records(responses, ["load_hourly"], ["Department", "OpenDate.Typed", "HourOpen", "UniqOrderId.OrdersCount", "DishSumInt", "DiscountSum"])
    keep = F.col("Department").isNotNull() & F.col("OpenDate_Typed").isNotNull() & F.col("HourOpen").isNotNull()
    recs = recs.where(keep).select(
        F.col("Department").alias("department"), business_day("OpenDate_Typed").alias("oper_day"),
        hour_label("HourOpen").alias("hour"),
        measure_amount("UniqOrderId_OrdersCount", count=True).cast("bigint").alias("orders_count"),
        measure_amount("DishSumInt").alias("revenue"), measure_amount("DiscountSum").alias("discount"), *APPLY_ORDER,
    )
    return last_per_key(recs, ["department", "oper_day", "hour"], APPLY_ORDER).drop(*APPLY_ORDER)


CRM_FIELDS = {
    "close_time": ("CloseTime", "ts"), "department": ("Department", "text"), "order_num": ("OrderNum", "int"),
    "pay_types_combo": ("PayTypes.Combo", "text"), "banquet": ("Banquet", "text"),
    "delivery_close_time": ("Delivery.CloseTime", "ts"), "delivery_customer_name": ("Delivery.CustomerName", "text"),
    "delivery_phone": ("Delivery.Phone", "text"), "delivery_customer_phone": ("Delivery.CustomerPhone", "text"),
    "delivery_email": ("Delivery.Email", "text"), "delivery_service_type": ("Delivery.ServiceType", "text"),
    "table_num": ("TableNum", "int"), "order_discount_type": ("OrderDiscount.Type", "text"),
    "origin_name": ("OriginName", "text"), "dish_sum_int": ("DishSumInt", "money"),
    "discount_sum": ("DiscountSum", "money"), "product_cost": ("ProductCostBase.ProductCost", "money"),
}

DELIVERY_RESPONSE_FIELDS = {
    "department": ("Department", "text"), "delivery_cooking_finish_time": ("Delivery.CookingFinishTime", "ts"),
    "delivery_number": ("Delivery.Number", "int"), "open_time": ("OpenTime", "ts"), "open_date": ("OpenDate.Typed", "day"),
    "delivery_print_time": ("Delivery.PrintTime", "ts"), "delivery_send_time": ("Delivery.SendTime", "ts"),
    "delivery_actual_time": ("Delivery.ActualTime", "ts"), "delivery_close_time": ("Delivery.CloseTime", "ts"),
    "delivery_expected_time": ("Delivery.ExpectedTime", "ts"), "delivery_source_key": ("Delivery.SourceKey", "text"),
    "delivery_comment": ("Delivery.DeliveryComment", "text"), "delivery_region": ("Delivery.Region", "text"),
    "delivery_customer_name": ("Delivery.CustomerName", "text"), "delivery_phone": ("Delivery.Phone", "text"),
    "delivery_address": ("Delivery.Address", "text"), "delivery_courier": ("Delivery.Courier", "text"),
}


def _typed(field: str, kind: str):
    c = F.col(column_name(field))
    if kind == "ts":
        return timestamp_text(c)
    if kind == "int":
        return integer_text(c)
    if kind == "day":
        return business_day(c)
    if kind == "money":
        return measure_amount(c, blank=None, strict=False)
    return c


def _typed_records(responses: DataFrame, kind: str, mapping: dict) -> DataFrame:
    recs = scan_records(responses, [kind], [f for f, _ in mapping.values()])
    return recs.select(*[_typed(f, k).alias(name) for name, (f, k) in mapping.items()], *APPLY_ORDER)


def crm_orders_from_responses(responses: DataFrame) -> DataFrame:
    """CRM records under the four-column key; the last record gives every column."""
    recs = _typed_records(responses, "crm_sales", CRM_FIELDS)
    return last_per_key(recs, CRM_KEY, APPLY_ORDER).select(*CRM_COLUMNS)


def delivery_timeline_from_responses(responses: DataFrame) -> DataFrame:
    """Delivery records per key: the first record fixes opening time, day and region."""
    recs = _typed_records(responses, "delivery_light", DELIVERY_RESPONSE_FIELDS)
    return last_per_key(recs, DELIVERY_KEY, APPLY_ORDER, first_columns=DELIVERY_FIRST_ONLY).select(*DELIVERY_COLUMNS)


STOCK_FIELDS = {
    "department": "Department", "product_num": "Product.Num", "product_name": "Product.Name",
    "product_type": "Product.Type", "measure_unit": "Product.MeasureUnit", "document": "Document",
    "transaction_type": "TransactionType",
}


def stock_updates(responses: DataFrame) -> DataFrame:
    """Stock records rolled up per response, ready to be merged into the stored stock table.

    Responses apply one after another, so for each merge key the row of the
    latest response holding it wins.
    """
    recs = scan_records(responses, ["stock_tx"], [*STOCK_FIELDS.values(), "DateTime.DateTyped", "Amount.StoreInOutTyped"])
    postings = recs.select(
        *[F.col(column_name(f)).alias(n) for n, f in STOCK_FIELDS.items()],
        business_day("DateTime_DateTyped").alias("oper_day"),
        measure_amount("Amount_StoreInOutTyped").alias("turnover"),
        "response_id", "fetched_at", "record_no",
    )
    per_response = _rollup_per_response(postings)
    route = F.when(F.col("document").isNull(), F.col("oper_day"))
    keyed = per_response.withColumn("__day_key", route)
    latest = last_per_key(keyed, ["department", "product_num", "document", "transaction_type", "__day_key"], ["fetched_at", "response_id"])
    return latest.drop("__day_key", "fetched_at", "response_id")


def _rollup_per_response(postings: DataFrame) -> DataFrame:
    doc = F.nullif(F.col("document"), F.lit(""))
    p = postings.withColumn("document", doc).withColumn("__day_key", F.when(F.col("document").isNull(), F.col("oper_day")))
    key = ["response_id", "department", "product_num", "document", "transaction_type", "__day_key"]
    out = p.groupBy(*key).agg(
        F.any_value("fetched_at").alias("fetched_at"),
        F.max("oper_day").alias("oper_day"),
        F.min_by(F.struct("product_name", "product_type", "measure_unit"), F.col("record_no")).alias("__n"),
        F.sum("turnover").cast(MONEY).alias("turnover"),
    )
    return out.select(
        "response_id", "fetched_at", "department", "product_num", "document", "transaction_type", "oper_day",
        "__n.product_name", "__n.product_type", "__n.measure_unit", "turnover",
    )
