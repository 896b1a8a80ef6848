"""Daily payroll and advertising spend from the exported payroll sheet.

The sheet is read by cell position: 0 day, 1 cooks, 2 couriers, 3 waiters and
office, 4 cleaners, 5 restaurant, 6 ad budget, 7 ad payroll. The whole sheet
is loaded on every run; a later row for the same restaurant and day wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablier.functions.cleaning import local_date, local_number, strip_ws
from tablier.functions.predicates import period_condition
from tablier.operators.dedupe import last_per_key
from tablier.schemas import MONEY, PAYROLL_AMOUNTS, PAYROLL_COLUMNS, PAYROLL_DAY_CELL, PAYROLL_DEPARTMENT_CELL
from tablier.sources.sheets import read_grid

GRID_COLUMNS = {
    0: "day_cell", 1: "fot_povar_cell", 2: "fot_kur_cell", 3: "fot_ofis_cell", 4: "fot_uborsh_cell",
    5: "department_cell", 6: "reklama_budget_cell", 7: "fot_reklamy_cell",
}


def sheet_grid(sheet: DataFrame) -> DataFrame:
    """Usable sheet rows with the eight cells as text, untouched."""
    return read_grid(sheet, GRID_COLUMNS)


def sheet_dates(sheet: DataFrame) -> DataFrame:
    """Day cell of every non-empty sheet row read as a local date."""
    cell = F.get(F.col("cells"), PAYROLL_DAY_CELL)
    return sheet.where(F.size("cells") >= 1).select("row_id", cell.alias("day_text"), local_date(cell).alias("day"))


def sheet_amounts(sheet: DataFrame) -> DataFrame:
    """Every amount cell a sheet row has, with its value read as a local number."""
    cells = F.array(*[F.struct(F.lit(p).alias("position"), F.get(F.col("cells"), p).alias("cell_text")) for p in PAYROLL_AMOUNTS])
    exploded = sheet.select("row_id", F.size("cells").alias("__n"), F.explode(cells).alias("__c"))
    present = exploded.where(F.col("__c.position") < F.col("__n"))
    return present.select(
        "row_id", F.col("__c.position").cast("int").alias("position"), F.col("__c.cell_text").alias("cell_text"),
        local_number(F.col("__c.cell_text")).alias("amount"),
    )


def _classified(sheet: DataFrame) -> DataFrame:
    """Sheet rows with the parsed day and restaurant and why a row is unusable."""
    day = local_date(F.get(F.col("cells"), PAYROLL_DAY_CELL))
    dept = strip_ws(F.get(F.col("cells"), PAYROLL_DEPARTMENT_CELL))
    short = F.size("cells") < 8
    reason = (
        F.when(F.col("row_no") == 1, "header")
        .when(short, "short_row")
        .when(day.isNull(), "bad_day")
        .when(F.coalesce(dept, F.lit("")) == "", "no_department")
    )
    amounts = [local_number(F.get(F.col("cells"), p)).alias(name) for p, name in PAYROLL_AMOUNTS.items()]
    return sheet.select(
        "row_id", "sheet_name", "row_no", reason.alias("reason"),
        F.when(~short, dept).alias("department"), F.when(~short, day).alias("oper_day"), *amounts,
    )


def payroll_daily(sheet: DataFrame) -> DataFrame:
    """One row per (restaurant, day): the sheet row with the greatest (sheet, row) wins."""
    usable = _classified(sheet).where(F.col("reason").isNull())
    latest = last_per_key(
        usable.select(*PAYROLL_COLUMNS, "sheet_name", "row_no"), ["department", "oper_day"], ["sheet_name", "row_no"]
    )
    return latest.select(*PAYROLL_COLUMNS)


def payroll_rejected_rows(sheet: DataFrame) -> DataFrame:
    """Sheet rows the daily load does not use, each with the first reason that applies.

    Together with the rows behind ``payroll_daily`` they are every sheet row once.
    """
    c = _classified(sheet)
    rejected = c.where(F.col("reason").isNotNull()).select("row_id", "sheet_name", "row_no", "reason")
    usable = c.where(F.col("reason").isNull()).select("row_id", "sheet_name", "row_no", "department", "oper_day")
    winners = last_per_key(usable, ["department", "oper_day"], ["sheet_name", "row_no"]).select("row_id")
    superseded = usable.join(winners, "row_id", "left_anti").select(
        "row_id", "sheet_name", "row_no", F.lit("superseded").alias("reason")
    )
    return rejected.unionByName(superseded)


def margin_with_payroll(sales_totals: DataFrame, payroll: DataFrame, start=dt.date(2025, 1, 1), end=dt.date(2026, 1, 1)) -> DataFrame:
    """Daily sales totals beside daily payroll and ad spend per restaurant.

    A full outer join on (restaurant, day): either side may be missing.
    ``labor_cost`` adds the four payroll columns; no margin is derived.
    """
    s = sales_totals.select("department", "oper_day", "revenue", "discount", "product_cost")
    p = payroll.where(period_condition("oper_day", start, end))
    joined = s.join(p, ["department", "oper_day"], "full_outer")
    labor = (F.col("fot_povar") + F.col("fot_kur") + F.col("fot_ofis") + F.col("fot_uborsh")).cast(MONEY)
    return joined.select(
        "department", "oper_day", "revenue", "discount", "product_cost",
        "fot_povar", "fot_kur", "fot_ofis", "fot_uborsh", "reklama_budget", "fot_reklamy", labor.alias("labor_cost"),
    )
