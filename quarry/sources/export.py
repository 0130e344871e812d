"""One entry point for exporting a prepared table: workbooks, CSV or Parquet, optionally indexed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from quarry.operators.order import with_row_index
from quarry.sources.csv import write_csv
from quarry.sources.workbook import MAX_DATA_ROWS, write_workbooks


def export_table(df: DataFrame, path: str, format: str = "xlsx", sheet_name: str = "Data",
                 index_by: Sequence[str | Column] | None = None, mode: str = "errorifexists",
                 max_rows: int = MAX_DATA_ROWS) -> None:
    """Write ``df`` to ``path`` as ``xlsx`` workbooks, ``csv`` files or ``parquet``.

    With ``index_by`` a 0-based ``row_index`` in that order is written as the
    first column (this costs one range shuffle). Workbooks are always added to
    the folder; ``mode`` applies to CSV and Parquet.
    """
    out = with_row_index(df, list(index_by)) if index_by else df
    if format == "xlsx":
        write_workbooks(out, path, sheet_name=sheet_name, max_rows=max_rows)
    elif format == "csv":
        write_csv(out, path, mode=mode)
    elif format == "parquet":
        out.write.mode(mode).parquet(path)
    else:
        raise ValueError(f"unknown export format {format!r}")
