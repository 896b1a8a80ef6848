"""Loads read current data, and numbers are read exactly."""

import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablier import jobs
from tablier.functions.cleaning import local_number, measure_amount


def test_a_rerun_in_the_same_session_sees_lines_that_arrived_since(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/pos_lines.parquet")
    lines.where("line_id % 2 = 0").write.parquet(str(tmp_path / "pos_lines.parquet"))
    spark.read.parquet(f"{sf0001}/margin_store.parquet").write.parquet(str(tmp_path / "margin_store.parquet"))
    total = lambda base: jobs.margin_daily(spark, str(base)).agg(F.sum("revenue")).first()[0]
    before = total(tmp_path)
    lines.where("line_id % 2 = 1").write.parquet(str(tmp_path / "late"))
    for k, file in enumerate((tmp_path / "late").glob("*.parquet")):
        shutil.copy(file, tmp_path / "pos_lines.parquet" / f"part-late-{k}.parquet")
    assert total(tmp_path) == total(sf0001) != before


def test_numbers_are_rounded_once_and_counts_truncated(spark):
    rows = spark.createDataFrame([("1234.56784999999998", "2.99999999999999"), ("-0.00005", "-.9"), ("", "1.5e1"), (None, "")], "amount string, n string")
    got = [tuple(r) for r in rows.select(measure_amount("amount"), measure_amount("n", count=True), local_number("amount")).collect()]
    text = [tuple(map(str, r)) for r in got]
    assert text == [("1234.5678", "2.0000", "1234.5678"), ("-0.0001", "0.0000", "-0.0001"), ("0.0000", "15.0000", "0.0000"), ("0.0000", "0.0000", "0.0000")]
    assert got[0][0] == Decimal("1234.5678")


@pytest.mark.parametrize("text", ["  ", "n/a", "123456789012345678"])
def test_other_text_and_too_large_amounts_fail(spark, text):
    rows = spark.createDataFrame([(text,)], "amount string")
    with pytest.raises(Exception, match="not a number|too large"):
        rows.select(measure_amount("amount")).collect()
