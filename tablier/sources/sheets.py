"""Reading exported spreadsheets by cell position."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_grid(sheet: DataFrame, columns: Mapping[int, str], *, min_cells: int = 8, header_row: int = 1) -> DataFrame:
    """Rows of an exported sheet as text columns picked by cell position.

    ``sheet`` has one row per sheet row (``row_id``, ``sheet_name``,
    ``row_no``, ``cells`` as ``array<string>``). The header row and rows with
    fewer than ``min_cells`` cells are skipped; extra cells are ignored.
    Cells are kept exactly as stored.
    """
    usable = sheet.where((F.col("row_no") != header_row) & (F.size("cells") >= min_cells))
    return usable.select(
        "row_id", "sheet_name", "row_no", *[F.get(F.col("cells"), i).alias(name) for i, name in columns.items()]
    )
