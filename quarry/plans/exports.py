"""Bike-share preparation end to end as Spark jobs: read exports, prepare, write for BI tools.

* :func:`prepare_export_workbooks` - zipped CSV exports -> prepared rows with a
  time-ordered row index -> xlsx workbooks (sheet ``Data``) -> rows read back.
* :func:`workbook_export` - the prepared table of a data folder as workbooks.
* :func:`prepared_table_csv_export` - the prepared table as a folder of CSV files.

The row index is the distributed one of :func:`quarry.operators.order.with_row_index`
(range partitioning plus broadcast per-partition offsets), so numbering a
100 TB table never funnels it through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.operators.order import with_row_index
from quarry.operators.prepare import prepare_bike_share
from quarry.plans.sales_quality import output_folder
from quarry.session import work_dir
from quarry.sources.csv import read_csv, write_csv
from quarry.sources.tables import BIKE_HOURS_SCHEMA, read_table
from quarry.sources.workbook import MAX_DATA_ROWS, read_workbooks, write_workbooks
from quarry.sources.zipped import read_zipped_csv

PREPARED_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("count", T.LongType()),
    T.StructField("temp_real_C", T.DoubleType()),
    T.StructField("temp_feels_like_C", T.DoubleType()),
    T.StructField("humidity_percent", T.DoubleType()),
    T.StructField("wind_speed_kph", T.DoubleType()),
    T.StructField("weather", T.StringType()),
    T.StructField("is_holiday", T.DoubleType()),
    T.StructField("is_weekend", T.DoubleType()),
    T.StructField("season", T.StringType()),
    T.StructField("area_id", T.LongType()),
])

INDEXED_SCHEMA = T.StructType([T.StructField("row_index", T.LongType()), *PREPARED_SCHEMA.fields])


def indexed_prepared(raw: DataFrame) -> DataFrame:
    """Prepared rows with their 0-based position by time then area as the first column."""
    return with_row_index(prepare_bike_share(raw), ["time", "area_id"])


def export_workbooks(raw: DataFrame, out: str, max_rows: int = MAX_DATA_ROWS) -> None:
    """Prepare raw readings and write them, indexed, as workbooks into ``out``."""
    write_workbooks(indexed_prepared(raw), out, sheet_name="Data", max_rows=max_rows)


def prepare_export_workbooks(spark: SparkSession, archives: str, out: str, max_rows: int = MAX_DATA_ROWS) -> DataFrame:
    """Zipped CSV exports of raw readings -> prepared, indexed workbooks in ``out``; returns the rows read back."""
    raw = read_zipped_csv(spark, archives, BIKE_HOURS_SCHEMA)
    export_workbooks(raw, out, max_rows)
    return read_workbooks(spark, out, INDEXED_SCHEMA)


def workbook_export(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared bike table of ``folder`` written as workbooks; returns the rows read back."""
    out = work_dir(spark, "workbook_export")
    export_workbooks(read_table(spark, folder, "bike_hours"), out)
    return read_workbooks(spark, out, INDEXED_SCHEMA)


def prepared_table_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared bike table written as headered CSV files (the folder is replaced); returns the rows read back."""
    out = output_folder(spark, "prepared_table_csv_export", folder)
    write_csv(prepare_bike_share(read_table(spark, folder, "bike_hours")), out, mode="overwrite")
    return read_csv(spark, out, PREPARED_SCHEMA)
