"""Incremental margin loads, the folded change log and the nightly load of report responses."""

import datetime as dt

from pyspark.sql import functions as F

from tablier import jobs
from tablier.sinks import tables
from tablier.streaming import changelog


def figures(table):
    return sorted(map(repr, table.drop("updated_at").collect()))


def test_a_second_run_without_new_lines_changes_no_figure(spark, sf0001, tmp_path):
    folder = str(tmp_path / "margin")
    first = figures(jobs.margin_incremental_load(spark, sf0001, folder))
    before = tables.slice_folders(spark, folder)
    assert figures(jobs.margin_incremental_load(spark, sf0001, folder)) == first
    # Only months with lines that landed after the run clock are written again.
    late = spark.read.parquet(f"{sf0001}/pos_lines.parquet").where(F.col("exported_at") > F.lit(jobs.RUN_TS))
    months = {f"table_slice={r[0]}" for r in late.select(F.date_format("open_date", "yyyy-MM")).distinct().collect()}
    assert {k for k, v in tables.slice_folders(spark, folder).items() if before[k] != v} <= months


def test_changes_fold_in_parts_and_again_to_the_same_table(spark, odd, tmp_path):
    changes = spark.read.parquet(f"{odd}/margin_changes.parquet")
    whole = figures(jobs.margin_stream_compaction(spark, odd))
    folder, log = str(tmp_path / "margin"), str(tmp_path / "log")
    middle = changes.agg(F.percentile_approx("version", 0.5)).first()[0]
    changelog.add_changes(changes.where(F.col("version") <= middle), log)
    jobs.margin_stream_compaction(spark, odd, folder, log)
    assert changelog.waiting(spark, log) == []
    changelog.add_changes(changes.where(F.col("version") > middle), log)
    assert figures(jobs.margin_stream_compaction(spark, odd, folder, log)) == whole
    changelog.add_changes(changes, log)
    assert figures(jobs.margin_stream_compaction(spark, odd, folder, log)) == whole


def test_a_failed_fold_and_late_changes_leave_the_log_for_the_next_run(spark, tmp_path):
    log, rows = str(tmp_path / "log"), spark.createDataFrame([(1,)], "version int")
    changelog.add_changes(rows, log)

    def fail(changes):
        raise OSError("no space left")

    try:
        changelog.fold(spark, log, fail)
    except OSError:
        pass
    assert len(changelog.waiting(spark, log)) == 1
    # A change that arrives while the others are folded waits.
    assert changelog.fold(spark, log, lambda changes: changelog.add_changes(rows, log)) == 1
    assert len(changelog.waiting(spark, log)) == 1


def test_nightly_run_reports_what_it_stored(spark, sf0001, tmp_path):
    root = str(tmp_path / "reports")
    first = {r["target"]: r for r in jobs.reports_nightly_run(spark, sf0001, root).collect()}
    landed = spark.read.parquet(f"{sf0001}/olap_responses.parquet")
    assert len(first) == 6
    single = {"margin": jobs.responses_to_margin, "stock_tx": jobs.responses_to_stock_transactions, "discount_types": jobs.responses_to_discount_types}
    for target, row in first.items():
        kinds = jobs.RESPONSE_TABLES[target][1]
        assert row["responses"] == landed.where(F.col("report_kind").isin(*kinds)).count()
        assert row["rows_after"] == tables.read_latest(spark, f"{root}/{target}").count()
        if target in single:
            assert figures(tables.read_latest(spark, f"{root}/{target}")) == figures(single[target](spark, sf0001))
    again = {r["target"]: r for r in jobs.reports_nightly_run(spark, sf0001, root).collect()}
    assert all(again[t]["rows_before"] == again[t]["rows_after"] == first[t]["rows_after"] for t in first)
    assert all(again[t]["control_total"] == first[t]["control_total"] for t in first)
    assert jobs.RUN_TS == dt.datetime(2026, 1, 1)
