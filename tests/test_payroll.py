import datetime as dt
from decimal import Decimal

import pytest

PAYROLL_JOBS = [
    "sheet_grid_scan", "clean_local_dates", "clean_local_numbers", "payroll_daily",
    "payroll_rejected_rows", "margin_with_payroll",
]


def test_local_dates_and_numbers(spark):
    from tablier.functions.cleaning import local_date, local_number

    days = ["05.03.2024", "5.3.24", "01.01.68", "01.01.69", "31.02.2024", "2024-03-05", "5.3.202", "", " 5.3.2024 "]
    got = [r[0] for r in spark.createDataFrame([(d,) for d in days], "s string").select(local_date("s")).collect()]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2068, 1, 1), dt.date(1969, 1, 1), None, None, None, None, dt.date(2024, 3, 5)]
    # Amount texts as a spreadsheet exports them; made up for the test.
    nums = ["1 234,50", "12 000", "-5,5", "1,234", "1e3", "1.234,56", "1 000", "12d", "", None, "nan", "inf", "1_000", "3,579.75"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in nums], "s string").select(local_number("s")).collect()]
    want = [Decimal("1234.5"), Decimal("12000"), Decimal("-5.5"), Decimal("1.234"), Decimal("1000")] + [Decimal(0)] * 9
    assert got == want
