"""Hand-built cases for the operators, odd rows included.

All rows are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from tablier.functions.cleaning import canonical_code, discount_label, hour_label, measure_amount
from tablier.operators.lifecycle import batch_balances, replace_range
from tablier.operators.merge import merge_by_key
from tablier.operators.reconcile import discrepancies
from tablier.operators.reports import channel_split, document_rollup
from tablier.plans.sales import merge_margin
from tablier.plans.stock import merge_stock, quantity_column
from tablier.sources.chunks import chunk_plan

d = [dt.date(2025, 3, i) for i in range(1, 10)]
RUN = dt.datetime(2026, 1, 1)


def test_hour_labels_and_labels(spark):
    labels = ["10", "10 всего", "07", "всего", "-3", "99", " 9 ", "9"]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in labels], "s string").select(hour_label("s")).collect()]
    assert got == [10, 10, 7, 0, 0, 99, 9, 9]
    raw = [None, "", "   ", " Promo ", "promo", "Pro  mo"]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in raw], "s string").select(discount_label("s")).collect()]
    assert got == ["Без скидки", "Без скидки", "Без скидки", "Promo", "promo", "Pro  mo"]
    codes = ["0722", "00000", "0", " 0900 ", "", "100"]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in codes], "s string").select(canonical_code("s")).collect()]
    assert got == ["722", "0", "0", "900", "", "100"]


def test_measures_truncate_counts_and_fail_on_junk(spark):
    df = spark.createDataFrame([("3.9",), (None,), ("",), ("-2.5",), ("1e3",)], "s string")
    assert [r[0] for r in df.select(measure_amount("s", count=True)).collect()] == [D(3), D(0), D(0), D(-2), D(1000)]
    bad = spark.createDataFrame([("abc",)], "s string").select(measure_amount("s"))
    with pytest.raises(Exception):
        bad.collect()


def test_channel_split(spark):
    rows = [  # line_id, dept, day, service, revenue: courier 100, no service 30, a repeated copy
        (1, "A", d[0], "COURIER", D(100)), (2, "A", d[0], None, D(30)), (2, "A", d[0], None, D(30)),
        (3, "A", d[1], "PICKUP", None),
    ]
    lines = spark.createDataFrame(rows, "line_id long, department string, oper_day date, delivery_service_type string, dish_sum_int decimal(18,4)")
    lines = lines.selectExpr("*", "CAST(0 AS DECIMAL(18,4)) AS discount_sum", "CAST(NULL AS DECIMAL(18,4)) AS product_cost")
    out = {(r.department, r.oper_day): r for r in channel_split(lines).collect()}
    a = out[("A", d[0])]
    assert (a.revenue, a.revenue_courier, a.revenue_pickup, a.product_cost) == (D(130), D(100), None, D(0))
    b = out[("A", d[1])]
    assert (b.revenue, b.revenue_courier, b.revenue_pickup) == (D(0), None, D(0))


MARGIN = ("department string, oper_day date, revenue decimal(18,4), discount decimal(18,4), product_cost decimal(18,4), "
          "revenue_courier decimal(18,4), discount_courier decimal(18,4), product_cost_courier decimal(18,4), "
          "revenue_pickup decimal(18,4), discount_pickup decimal(18,4), product_cost_pickup decimal(18,4), updated_at timestamp_ntz")
REPORT = MARGIN.rsplit(",", 1)[0]


def test_margin_merge_keeps_stale_channels_and_is_idempotent(spark):
    old = dt.datetime(2025, 1, 1)
    store = spark.createDataFrame([
        ("A", d[0], D(1), D(1), D(1), D(5), D(5), D(5), D(40), D(4), D(4), old),
        ("B", d[0], D(9), D(9), D(9), None, None, None, None, None, None, old),
    ], MARGIN)
    report = spark.createDataFrame([
        ("A", d[0], D(130), D(0), D(0), D(100), D(0), D(0), None, None, None),
        ("C", d[1], D(7), D(0), D(0), None, None, None, D(7), D(0), D(0)),
    ], REPORT)
    out = {(r.department, r.oper_day): r for r in merge_margin(store, report, RUN).collect()}
    assert len(out) == 3
    a = out[("A", d[0])]
    assert (a.revenue, a.revenue_courier, a.revenue_pickup, a.discount_pickup, a.updated_at) == (D(130), D(100), D(40), D(4), RUN)
    assert out[("B", d[0])].updated_at == old and out[("B", d[0])].revenue == D(9)
    c = out[("C", d[1])]
    assert (c.revenue_courier, c.revenue_pickup) == (None, D(7))
    again = merge_margin(spark.createDataFrame(list(out.values()), MARGIN), report, RUN).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, out.values()), key=repr)


def test_merge_insert_only_and_null_keys(spark):
    target = spark.createDataFrame([(None, 1, "N", "A"), ("k", 2, "N", "A")], "key string, n int, region string, courier string")
    source = spark.createDataFrame([(None, 1, "S", None), ("x", 3, "S", "B")], "key string, n int, region string, courier string")
    out = {(r.key, r.n): (r.region, r.courier) for r in merge_by_key(target, source, ["key", "n"], keep_existing=["region"]).collect()}
    assert out == {(None, 1): ("N", None), ("k", 2): ("N", "A"), ("x", 3): ("S", "B")}
    empty = source.limit(0)
    assert merge_by_key(target, empty, ["key", "n"]).count() == 2


def test_first_channel_record_creates_zero_totals(spark):
    store = spark.createDataFrame([], MARGIN)
    src = spark.createDataFrame([("A", d[0], D(100), True)], "department string, oper_day date, revenue_courier decimal(18,4), f boolean")
    out = merge_by_key(store, src, ["department", "oper_day"], guarded={"revenue_courier": "f"},
                       insert_defaults={"revenue": 0, "discount": 0, "product_cost": 0}).collect()
    assert (out[0].revenue, out[0].revenue_courier, out[0].revenue_pickup) == (D(0), D(100), None)


POSTING = ("move_id long, department string, product_num string, document string, transaction_type string, oper_day date, "
           "product_name string, product_type string, measure_unit string, turnover decimal(18,4)")


def test_document_rollup_and_routed_merge(spark):
    rows = [
        (1, "R", "0722", "D1", "T", d[0], None, "P", "kg", D(5)),
        (2, "R", "0722", "D1", "T", d[1], "Dough", "P", "kg", D(-2)),
        (3, "R", "0722", None, "T", d[0], "Dough", "P", "kg", D(1)),
        (4, "R", "0722", "", "T", d[0], "Base", "P", "kg", D(2)),
        (5, "R", "0722", None, "T", d[1], "Dough", "P", "kg", D(4)),
        (5, "R", "0722", None, "T", d[1], "Dough", "P", "kg", D(4)),
        (6, "R", "0722", " ", "T", d[1], "Blank", "P", "kg", None),
    ]
    rolled = document_rollup(spark.createDataFrame(rows, POSTING))
    got = {(r.oper_day, r.document, r.product_name, r.turnover) for r in rolled.collect()}
    assert got == {(d[1], "D1", None, D(3)), (d[0], None, "Dough", D(3)), (d[1], None, "Dough", D(4)), (d[1], " ", "Blank", D(0))}
    cols = "department string, product_num string, document string, transaction_type string, oper_day date, product_name string, product_type string, measure_unit string, turnover decimal(18,4), updated_at timestamp_ntz"
    store = spark.createDataFrame([], cols)
    first = merge_stock(store, rolled, RUN)
    again = merge_stock(first, rolled, RUN)
    assert again.count() == first.count() == 4
    moved = document_rollup(spark.createDataFrame([(7, "R", "0722", "D1", "T", d[2], "Dough", "P", "kg", D(9))], POSTING))
    final = {(r.oper_day, r.document, r.turnover) for r in merge_stock(again, moved, RUN).collect() if r.document == "D1"}
    assert final == {(d[2], "D1", D(9))}


def test_quantity_column_is_conformed():
    assert quantity_column(["document", "amount", "x"]) == "amount"
    with pytest.raises(ValueError):
        quantity_column(["document", "qty"])
    with pytest.raises(ValueError):
        quantity_column(["turnover"])


BAL = "department string, product_num string, product_name string, snapshot_day date, production_day date, qty_closing decimal(18,4)"
COUNTS = "count_id long, department string, product_num string, product_name string, anchor_day date, production_day date, qty_fact decimal(18,4)"


def test_reconciliation_case(spark):
    plan = spark.createDataFrame([
        ("R", "0722", "Dough", d[4], d[0], D(10)), ("R", "0722", "Dough", d[4], d[1], D(5)),
        ("R", "0722", "Dough", d[4], d[2], D(4)), ("R", "0722", "Dough", d[4], d[3], D(0)),
        ("R", "0603", "Cream", d[4], d[0], D(7)),
    ], BAL)
    counts = spark.createDataFrame([
        (1, "R", "0722", None, d[4], d[0], D(8)), (2, "R", "0722", None, d[4], d[2], D(4)),
        (3, "R", "0722", None, d[4], d[3], D(0)), (4, "R", "0900", None, d[4], d[3], D(3)),
        (5, "R", "0722", None, d[4], None, D(1)),
    ], COUNTS)
    items = spark.createDataFrame([("900", "Sauce"), ("0900", "Zest"), ("0722", None)], "product_num string, product_name string")
    got = {(r.product_num, r.production_day, r.product_name, r.plan_qty, r.fact_qty, r.diff_qty) for r in discrepancies(plan, counts, items).collect()}
    assert got == {
        ("0722", d[0], "Dough", D(10), D(8), D(-2)), ("0722", d[1], "Dough", D(5), D(0), D(-5)),
        ("0722", d[2], "Dough", D(4), D(4), D(0)), ("0900", d[3], "Sauce", D(0), D(3), D(3)),
        ("0722", None, None, D(0), D(1), D(1)),
    }
    assert discrepancies(plan, counts.limit(0), items).count() == 0


def test_fifo_balances_and_range_refresh(spark):
    rows = [(1, "R", "0722", d[0], D(10)), (2, "R", "0722", d[1], D(5)), (3, "R", "0722", d[2], D(-12)),
            (4, "R", "0722", d[3], D(-6)), (5, "R", "0722", d[4], D(4)), (5, "R", "0722", d[4], D(4)),
            (6, "R", "0722", d[4], None)]
    posts = spark.createDataFrame(rows, "move_id long, department string, product_num string, oper_day date, turnover decimal(18,4)")
    posts = posts.selectExpr("*", "CAST(NULL AS STRING) AS product_name")
    got = {(r.snapshot_day, r.production_day, r.qty_closing) for r in batch_balances(posts, d[0], d[4]).collect()}
    assert got == {(d[0], d[0], D(10)), (d[1], d[0], D(10)), (d[1], d[1], D(5)), (d[2], d[1], D(3)), (d[4], d[4], D(1))}
    stored = spark.createDataFrame([("R", "0722", None, day, d[0], D(99)) for day in d[:4]], BAL)
    fresh = spark.createDataFrame([("R", "0722", None, d[1], d[0], D(1))], BAL)
    out = {(r.snapshot_day, r.qty_closing) for r in replace_range(stored, fresh, "snapshot_day", d[1], d[3]).collect()}
    assert out == {(d[0], D(99)), (d[1], D(1)), (d[3], D(99))}
    assert replace_range(stored, fresh, "snapshot_day", d[3], d[3]).count() == 4


def test_chunk_plan():
    plan = chunk_plan(dt.date(2025, 1, 1), dt.date(2025, 1, 17), 7)
    assert [(a.day, b.day) for _, a, b in plan] == [(1, 7), (8, 14), (15, 17)]
    assert chunk_plan(dt.date(2025, 1, 1), dt.date(2025, 1, 17), 0) == plan
    assert chunk_plan(dt.date(2025, 1, 2), dt.date(2025, 1, 1)) == []
    assert len(chunk_plan(dt.date(2025, 1, 1), dt.date(2025, 12, 31))) == 53


def test_courier_exclusion(spark):
    from tablier.functions.predicates import exclude

    df = spark.createDataFrame([("A",), ("Самовывоз",), (None,), ("",)], "c string")
    assert sorted(r.c for r in exclude(df, "c", [None, "Самовывоз"]).collect()) == ["", "A"]
    assert sorted((r.c if r.c is not None else "-") for r in exclude(df, "c", ["Самовывоз"]).collect()) == ["", "-", "A"]


def test_load_into_overwrites_with_null_and_stamps(spark):
    from tablier.plans.sales import load_into

    store = spark.createDataFrame([("A", d[0], 5, None)], "department string, oper_day date, orders_count int, updated_at timestamp_ntz")
    report = spark.createDataFrame([("A", d[0], None), ("B", d[0], 2)], "department string, oper_day date, orders_count int")
    out = {r.department: (r.orders_count, r.updated_at) for r in load_into(store, report, ["department", "oper_day"], RUN).collect()}
    assert out == {"A": (None, RUN), "B": (2, RUN)}


def test_duplicate_keys_fail_in_strict_mode(spark):
    from tablier.operators.dedupe import resolve_duplicates

    # Two rows for one key, as two loads of one label would give.
    df = spark.createDataFrame([("A", 1, 70), ("A", 1, 30), ("B", 1, 5)], "department string, day int, revenue int")
    last = {(r.department, r.revenue) for r in resolve_duplicates(df, ["department", "day"], ["revenue"], "last").collect()}
    assert last == {("A", 70), ("B", 5)}
    with pytest.raises(Exception):
        resolve_duplicates(df, ["department", "day"], ["revenue"], "error").collect()
    assert resolve_duplicates(df.where("department = 'B'"), ["department", "day"], ["revenue"], "error").count() == 1


def test_lookback_uses_explicit_dates_only_when_both_are_given():
    from tablier.functions.predicates import resolve_lookback

    as_of = dt.date(2026, 1, 1)
    assert resolve_lookback(as_of, 7) == (dt.date(2025, 12, 25), dt.date(2026, 1, 1))
    assert resolve_lookback(as_of, 7, start=dt.date(2025, 3, 1)) == (dt.date(2025, 12, 25), dt.date(2026, 1, 1))
    assert resolve_lookback(as_of, 7, dt.date(2025, 3, 1), dt.date(2025, 3, 5)) == (dt.date(2025, 3, 1), dt.date(2025, 3, 5))
    assert resolve_lookback(as_of, 1, include_today=True) == (dt.date(2025, 12, 31), dt.date(2026, 1, 2))
