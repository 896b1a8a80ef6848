"""Response jobs against plain-Python replays of the responses."""

from decimal import Decimal

import json
import os

import pandas as pd
import pytest

from tablier import jobs
from tablier.plans import responses
from tablier.sources import reports
from tests import replay as R
from tests.conftest import data_root
from tests.oracle import normalize


@pytest.fixture(params=["sf0.01", "odd"])
def sf001(request):
    return os.path.join(data_root(), request.param)


def rows(df):
    return normalize([tuple(r) for r in df.collect()])


def test_payload_scan(spark, sf001):
    want = []
    for r in R.table(sf001, "olap_responses"):
        if r["http_status"] != 200:
            continue
        reason, data = R.body_records(r["body"])
        if reason:
            continue
        for i, rec in enumerate(data):
            if isinstance(rec, dict):
                want += [(r["response_id"], r["report_kind"], i, k, R.text(v)) for k, v in rec.items()]
    assert rows(jobs.report_payload_scan(spark, sf001)) == normalize(want)


def test_refetch_list(spark, sf001):
    latest = {}
    for r in R.table(sf001, "olap_responses"):
        key = (r["report_kind"], r["period_from"], r["period_to"], r["include_high"])
        if key not in latest or (r["fetched_at"], r["response_id"]) > (latest[key]["fetched_at"], latest[key]["response_id"]):
            latest[key] = r
    want = []
    for key, r in latest.items():
        reason = "status" if r["http_status"] != 200 else R.body_records(r["body"])[0]
        if reason:
            want.append((*key, r["response_id"], r["http_status"], reason))
    assert rows(jobs.response_refetch_list(spark, sf001)) == normalize(want)


def test_margin_replay(spark, sf001):
    store = {(s["department"], s["oper_day"]): dict(s) for s in R.table(sf001, "margin_store")}
    groups = {"margin_total": ("revenue", "discount", "product_cost"),
              "margin_courier": ("revenue_courier", "discount_courier", "product_cost_courier"),
              "margin_pickup": ("revenue_pickup", "discount_pickup", "product_cost_pickup")}
    for r, _, rec in R.applied(sf001, set(groups)):
        dep, d = rec.get("Department"), rec.get("OpenDate.Typed")
        if not dep or not d:
            continue
        key = (dep, R.day(d))
        row = store.get(key)
        if row is None:
            row = {"department": key[0], "oper_day": key[1], **{c: None for g in groups.values() for c in g}}
            for c in groups["margin_total"]:
                row[c] = Decimal(0)
            store[key] = row
        vals = [R.amount(rec.get(f)) for f in ("DishSumInt", "DiscountSum", "ProductCostBase.ProductCost")]
        for c, v in zip(groups[r["report_kind"]], vals):
            row[c] = v
        row["updated_at"] = R.RUN_TS
    cols = jobs.responses_to_margin(spark, sf001).columns
    want = [tuple(row[c] for c in cols) for row in store.values()]
    assert rows(jobs.responses_to_margin(spark, sf001)) == normalize(want)


def test_discount_types_and_hourly_replay(spark, sf001):
    table = {}
    for _, _, rec in R.applied(sf001, {"discount_types"}):
        dep, d = rec.get("Department"), rec.get("OpenDate.Typed")
        if not dep or not d:
            continue
        label = R.strip(rec.get("OrderDiscount.Type")) or "Без скидки"
        table[(dep, R.day(d), label)] = (
            int(R.amount(rec.get("UniqOrderId.OrdersCount"), count=True)),
            R.amount(rec.get("DishSumInt")), R.amount(rec.get("DiscountSum")),
        )
    assert rows(jobs.responses_to_discount_types(spark, sf001)) == normalize([(*k, *v) for k, v in table.items()])
    table = {}
    for _, _, rec in R.applied(sf001, {"load_hourly"}):
        dep, d, h = rec.get("Department"), rec.get("OpenDate.Typed"), rec.get("HourOpen")
        if dep is None or d is None or h is None:
            continue
        table[(dep, R.day(d), R.hour(h))] = (
            int(R.amount(rec.get("UniqOrderId.OrdersCount"), count=True)),
            R.amount(rec.get("DishSumInt")), R.amount(rec.get("DiscountSum")),
        )
    assert rows(jobs.responses_to_load_hourly(spark, sf001)) == normalize([(*k, *v) for k, v in table.items()])


def test_delivery_replay(spark, sf001):
    fields = [
        ("department", "Department", str), ("delivery_cooking_finish_time", "Delivery.CookingFinishTime", R.stamp),
        ("delivery_number", "Delivery.Number", lambda v: int(Decimal(v))), ("open_time", "OpenTime", R.stamp),
        ("open_date", "OpenDate.Typed", R.day), ("delivery_print_time", "Delivery.PrintTime", R.stamp),
        ("delivery_send_time", "Delivery.SendTime", R.stamp), ("delivery_actual_time", "Delivery.ActualTime", R.stamp),
        ("delivery_close_time", "Delivery.CloseTime", R.stamp), ("delivery_expected_time", "Delivery.ExpectedTime", R.stamp),
        ("delivery_source_key", "Delivery.SourceKey", str), ("delivery_comment", "Delivery.DeliveryComment", str),
        ("delivery_region", "Delivery.Region", str), ("delivery_customer_name", "Delivery.CustomerName", str),
        ("delivery_phone", "Delivery.Phone", str), ("delivery_address", "Delivery.Address", str),
        ("delivery_courier", "Delivery.Courier", str),
    ]
    table = {}
    for _, _, rec in R.applied(sf001, {"delivery_light"}):
        row = {n: (conv(rec[f]) if rec.get(f) is not None else None) for n, f, conv in fields}
        key = (row["department"], row["delivery_cooking_finish_time"], row["delivery_number"])
        if key in table:
            for c in ("open_time", "open_date", "delivery_region"):
                row[c] = table[key][c]
        table[key] = row
    df = jobs.responses_to_delivery_timeline(spark, sf001)
    assert rows(df) == normalize([tuple(r[c] for c in df.columns) for r in table.values()])


def test_stock_replay(spark, sf001):
    store = {}
    for s in R.table(sf001, "stock_tx_store"):
        store[(s["department"], s["product_num"], s["document"], s["transaction_type"], s["oper_day"] if s["document"] is None else None)] = dict(s)
    rs = [r for r in R.table(sf001, "olap_responses") if r["report_kind"] == "stock_tx" and r["http_status"] == 200]
    rs.sort(key=lambda r: (r["fetched_at"], r["response_id"]))
    for r in rs:
        reason, data = R.body_records(r["body"])
        if reason:
            continue
        groups = {}
        for rec in data:
            if not isinstance(rec, dict):
                continue
            rec = {k: R.text(v) for k, v in rec.items()}
            doc = rec.get("Document") or None
            d = R.day(rec.get("DateTime.DateTyped"))
            key = (rec.get("Department"), rec.get("Product.Num"), doc, rec.get("TransactionType"), d if doc is None else None)
            g = groups.get(key)
            t = R.amount(rec.get("Amount.StoreInOutTyped"))
            if g is None:
                groups[key] = {"department": key[0], "product_num": key[1], "document": doc, "transaction_type": key[3],
                               "oper_day": d, "product_name": rec.get("Product.Name"), "product_type": rec.get("Product.Type"),
                               "measure_unit": rec.get("Product.MeasureUnit"), "turnover": t, "updated_at": R.RUN_TS}
            else:
                g["turnover"] += t
                if d is not None and (g["oper_day"] is None or d > g["oper_day"]):
                    g["oper_day"] = d
        store.update(groups)
    df = jobs.responses_to_stock_transactions(spark, sf001)
    assert rows(df) == normalize([tuple(r[c] for c in df.columns) for r in store.values()])


def test_crm_replay(spark, sf001):
    def money(v):
        if v is None or v.strip() == "":
            return None
        s = v.strip()
        return R.amount(s) if R.NUM.match(s) else None

    def whole(v):
        if v is None:
            return None
        try:
            return int(Decimal(v))
        except ArithmeticError:
            return None

    fields = [
        ("close_time", "CloseTime", R.stamp), ("department", "Department", str), ("order_num", "OrderNum", whole),
        ("pay_types_combo", "PayTypes.Combo", str), ("banquet", "Banquet", str),
        ("delivery_close_time", "Delivery.CloseTime", R.stamp), ("delivery_customer_name", "Delivery.CustomerName", str),
        ("delivery_phone", "Delivery.Phone", str), ("delivery_customer_phone", "Delivery.CustomerPhone", str),
        ("delivery_email", "Delivery.Email", str), ("delivery_service_type", "Delivery.ServiceType", str),
        ("table_num", "TableNum", whole), ("order_discount_type", "OrderDiscount.Type", str),
        ("origin_name", "OriginName", str), ("dish_sum_int", "DishSumInt", money),
        ("discount_sum", "DiscountSum", money), ("product_cost", "ProductCostBase.ProductCost", money),
    ]
    table = {}
    for _, _, rec in R.applied(sf001, {"crm_sales"}):
        row = tuple((conv(rec[f]) if rec.get(f) is not None else None) for _, f, conv in fields)
        table[(row[0], row[1], row[2], row[3])] = row
    assert rows(jobs.responses_to_crm_orders(spark, sf001)) == normalize(list(table.values()))


def test_records_of_long_bodies_are_handed_on_in_pieces():
    # Made-up responses.
    body = json.dumps({"data": [{"Department": "A", "DishSumInt": i} for i in range(5000)]})
    landed = pd.DataFrame([(k, "margin_total", pd.Timestamp(2025, 1, 1), 200, body) for k in range(3)])
    pieces = list(reports.parse_frames([landed]))
    assert max(map(len, pieces)) <= reports.ROWS_AT_ONCE
    parsed = pd.concat(pieces)
    assert parsed["record_no"].notna().sum() == 15000 and parsed["records"].dropna().tolist() == [5000] * 3


@pytest.mark.parametrize("read", [responses.measures, responses.refetch_list])
def test_long_bodies_go_to_workers_in_small_batches(spark, sf001, read):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    read(spark.read.parquet(f"{sf001}/olap_responses.parquet"))
    bodies = spark.range(0, 40, 1, 1).selectExpr("repeat('x', 1000000) AS body")
    sizes = bodies.mapInPandas(lambda frames: (pd.DataFrame({"n": [int(f["body"].str.len().sum())]}) for f in frames), "n bigint")
    assert max(r["n"] for r in sizes.collect()) <= 8_000_000
