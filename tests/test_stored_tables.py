"""Daily jobs keep their result in a stored table, and a load rewrites only what it touches."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablier import jobs
from tablier.plans import responses
from tablier.sinks import tables

KEPT = [
    "discount_types_daily", "load_hourly", "crm_orders", "delivery_timeline", "payroll_daily",
    "responses_to_discount_types", "responses_to_load_hourly", "responses_to_crm_orders", "responses_to_delivery_timeline",
]


@pytest.mark.parametrize("name", KEPT)
def test_a_job_stores_stamped_rows_and_a_rerun_changes_nothing(spark, sf0001, tmp_path, name):
    folder = str(tmp_path / name)
    first = getattr(jobs, name)(spark, sf0001, folder)
    stored = tables.read_latest(spark, folder)
    assert stored.count() > 0 and stored.where(F.col("updated_at") == F.lit(jobs.RUN_TS)).count() == stored.count()
    again = getattr(jobs, name)(spark, sf0001, folder)
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0


def test_a_one_day_load_leaves_other_months_untouched(spark, tmp_path):
    folder, kind, keys = str(tmp_path / "days"), "department string, oper_day date, revenue int, opened int", ["department", "oper_day"]
    day = lambda month, d: dt.date(2025, month, d)
    load = lambda rows, ts: tables.upsert(
        spark, folder, spark.createDataFrame(rows, kind), keys, F.date_format("oper_day", "yyyy-MM"), keep_existing=["opened"], run_ts=ts
    )
    load([("A", day(1, 1), 1, 1), ("A", day(2, 1), 2, 2), (None, None, 3, 3)], dt.datetime(2025, 3, 1))
    before = tables.slice_folders(spark, folder)
    load([("A", day(2, 1), 5, 5), ("B", day(2, 2), 6, 6), ("C", day(4, 1), 7, 7)], dt.datetime(2025, 3, 2))
    after = tables.slice_folders(spark, folder)
    assert {k for k in after if before.get(k) != after[k]} == {"table_slice=2025-02", "table_slice=2025-04"}
    rows = {(r.department, r.oper_day): (r.revenue, r.opened, r.updated_at.day) for r in tables.read_latest(spark, folder).collect()}
    assert rows == {
        ("A", day(1, 1)): (1, 1, 1), ("A", day(2, 1)): (5, 2, 2), (None, None): (3, 3, 1), ("B", day(2, 2)): (6, 6, 2), ("C", day(4, 1)): (7, 7, 2),
    }
    load([(None, None, 4, 4)], dt.datetime(2025, 3, 3))
    load([], dt.datetime(2025, 3, 4))
    assert tables.read_latest(spark, folder).count() == 5


def test_an_empty_first_load_makes_an_empty_table(spark, tmp_path):
    folder = str(tmp_path / "empty")
    tables.upsert(spark, folder, spark.createDataFrame([], "k date, v int"), ["k"], F.date_format("k", "yyyy-MM"))
    assert tables.read_latest(spark, folder).columns == ["k", "v", "updated_at"]


def test_a_missing_input_leaves_the_discrepancy_table_as_it_was(spark, sf0001, tmp_path):
    folder = str(tmp_path / "diff")
    rows = jobs.anchor_discrepancies(spark, sf0001, folder).count()
    assert jobs.anchor_discrepancies(spark, str(tmp_path / "nothing"), folder).count() == rows > 0


def test_unusable_responses_are_set_aside(spark, sf0001, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "scratch_dir", lambda _, name: str(tmp_path / name))
    jobs.report_payload_scan(spark, sf0001)
    kept = tables.read_latest(spark, str(tmp_path / "quarantine"))
    expected = responses.quarantine(spark.read.parquet(f"{sf0001}/olap_responses.parquet"))
    assert kept.count() == expected.count() > 0 and set(kept.columns) >= {"response_id", "reason"}


def test_a_stopped_backfill_goes_on_to_the_same_table(spark, sf0001, tmp_path):
    from tablier.plans import delivery

    lines = spark.read.parquet(f"{sf0001}/pos_lines.parquet")
    whole = delivery.delivery_backfill(lines)
    for stop in (1, 26, 52):
        folder = str(tmp_path / f"stop-{stop}")
        assert len(delivery.run_chunked_backfill(spark, lines, folder, max_chunks=stop)) == stop
        table = jobs.delivery_backfill(spark, sf0001, folder)
        assert table.exceptAll(whole).count() == whole.exceptAll(table).count() == 0


def figures(table):
    """A table's rows without their stamp."""
    return sorted(map(repr, table.drop("updated_at").collect()))


@pytest.mark.parametrize("name", ["margin_daily", "responses_to_margin", "stock_transactions", "stock_lookback_reload", "responses_to_stock_transactions"])
def test_a_merge_is_stored_and_a_rerun_changes_no_figure(spark, sf0001, tmp_path, name):
    folder = str(tmp_path / name)
    first = getattr(jobs, name)(spark, sf0001, folder)
    assert figures(first) == figures(tables.read_latest(spark, folder)) == figures(getattr(jobs, name)(spark, sf0001, folder))
    assert not list((tmp_path / name).glob("load=*"))


def test_a_document_that_moves_to_another_day_leaves_no_old_row(spark, sf0001, tmp_path):
    from tablier.plans import stock

    folder, day = str(tmp_path / "stock"), lambda d: dt.date(2025, 5, d)
    kind = "department string, product_num string, document string, transaction_type string, oper_day date, product_name string, product_type string, measure_unit string, turnover decimal(18,4)"
    row = lambda num, doc, d, qty: ("A", num, doc, "WRITEOFF", day(d), None, "GOODS", "kg", Decimal(qty))
    frame = lambda rows: spark.createDataFrame(rows, kind)
    stored = frame([row("1", "D1", 1, 5), row("1", None, 1, 7), *[row(str(n), "D", 2, n) for n in range(2, 40)]])
    tables.create(spark, folder, stored.withColumn("updated_at", F.lit(dt.datetime(2025, 5, 3)).cast("timestamp_ntz")), stock.product_slice())
    before = tables.slice_folders(spark, folder)
    merge = lambda old, new: stock.merge_stock(old, new, jobs.RUN_TS)
    tables.update(spark, folder, frame([row("1", "D1", 9, 6), row("1", None, 2, 8)]), stock.product_slice(), merge)
    found = {(r.document, r.oper_day, int(r.turnover)) for r in tables.read_latest(spark, folder).where("product_num = '1'").collect()}
    assert found == {("D1", day(9), 6), (None, day(1), 7), (None, day(2), 8)}
    after = tables.slice_folders(spark, folder)
    assert sum(before[part] != after[part] for part in after) == 1 and before.keys() == after.keys()
    rows = figures(tables.read_latest(spark, folder))
    tables.compact(spark, folder, stock.product_slice())
    assert figures(tables.read_latest(spark, folder)) == rows
    assert len({path.split("/")[-2] for path in tables.slice_folders(spark, folder).values()}) == 1


def test_a_channel_without_lines_stays_as_stored(spark, tmp_path):
    from tablier.plans import sales

    folder, month = str(tmp_path / "margin"), tables.month("oper_day")
    columns = [c for c in sales.MARGIN_COLUMNS if c not in sales.MARGIN_KEY]
    kind = "department string, oper_day date, " + ", ".join(f"{c} decimal(18,4)" for c in columns)
    row = lambda dep, m, *values: (dep, dt.date(2025, m, 1), *[None if v is None else Decimal(v) for v in values])
    stored = spark.createDataFrame([row("A", 1, *range(1, 10)), row("A", 2, *range(1, 10))], kind)
    tables.create(spark, folder, stored.withColumn("updated_at", F.lit(dt.datetime(2025, 5, 3)).cast("timestamp_ntz")), month)
    before = tables.slice_folders(spark, folder)
    report = spark.createDataFrame([row("A", 2, 20, 21, 22, None, None, None, 26, 27, 28), row("B", 2, 1, 1, 1, None, None, None, None, None, None)], kind)
    tables.update(spark, folder, report, month, lambda old, new: sales.merge_margin(old, new, jobs.RUN_TS))
    got = {(r.department, r.oper_day.month): [None if r[c] is None else int(r[c]) for c in columns] for r in tables.read_latest(spark, folder).collect()}
    assert got == {("A", 1): [*range(1, 10)], ("A", 2): [20, 21, 22, 4, 5, 6, 26, 27, 28], ("B", 2): [1, 1, 1] + [None] * 6}
    after = tables.slice_folders(spark, folder)
    assert [part for part in after if before[part] != after[part]] == ["table_slice=2025-02"]


def test_a_range_refresh_replaces_its_days_only(spark, sf0001, tmp_path):
    folder = str(tmp_path / "balances")
    stored = spark.read.parquet(f"{sf0001}/lot_balances.parquet")
    tables.create(spark, folder, stored, tables.month("snapshot_day"))
    before = tables.slice_folders(spark, folder)
    jobs.batch_lifecycle_range_refresh(spark, sf0001, folder)
    after = tables.slice_folders(spark, folder)
    assert {part for part in after if before.get(part) != after[part]} == {"table_slice=2025-07"}
    # Days without fresh rows become empty, a whole month's included.
    low, high = dt.date(2025, 3, 10), dt.date(2025, 5, 5)
    tables.replace_days(spark, folder, stored.limit(0), "snapshot_day", low, high)
    tables.replace_days(spark, folder, stored, "snapshot_day", high, high)
    left = tables.read_latest(spark, folder).where("month(snapshot_day) BETWEEN 3 AND 5")
    outside = stored.where("month(snapshot_day) BETWEEN 3 AND 5").where((F.col("snapshot_day") < low) | (F.col("snapshot_day") >= high))
    assert figures(left) == figures(outside)
