import pytest

from tablier import jobs

STOCK_JOBS = [
    "agg_document_rollup", "stock_transactions", "stock_lookback_reload", "topk_period_sample", "batch_lifecycle",
    "batch_lifecycle_range_refresh", "anchor_discrepancies", "stock_nightly_run", "discrepancy_summary",
    "document_span_check", "negative_stock_days", "repeated_counts_check", "code_mismatch_check", "clean_product_keys", "stock_store_drift",
]


def test_nightly_run_writes_each_stage(spark, sf0001, tmp_path):
    import datetime as dt

    from tablier.plans import stock

    def t(name):
        return spark.read.parquet(f"{sf0001}/{name}.parquet")

    run = dt.datetime(2026, 1, 1)
    out = stock.run_nightly(spark, t("stock_moves"), t("stock_tx_store"), t("stock_counts"), t("prep_items"), str(tmp_path), run_ts=run)
    assert set(out) == {"stock_tx", "batch_daily_lifecycle", "batch_anchor_diff", "sample"}
    written = sorted(p.name for p in next(tmp_path.iterdir()).iterdir())
    assert written == ["batch_anchor_diff", "batch_daily_lifecycle", "stock_tx"]
    assert out["stock_tx"].count() == jobs.stock_transactions(spark, sf0001).count()
    sample = out["sample"].collect()
    assert len(sample) <= 10 and [r["rank"] for r in sample] == list(range(1, len(sample) + 1))
    stamps = {(r.created_at, r.updated_at) for r in out["batch_anchor_diff"].select("created_at", "updated_at").distinct().collect()}
    assert stamps <= {(run, run)}
