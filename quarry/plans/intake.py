"""Loading CSV exports that come without a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import ship_package
from quarry.sources.csv import inferred_schema, profile_text, read_text, typed_from_strings

REPORT = "export string, position int, column_name string, inferred_type string, non_missing bigint, n_rows bigint"


def load_exports(spark: SparkSession, exports: dict[str, str], out: str, line_breaks: bool = True) -> DataFrame:
    """Write each export as a typed Parquet table ``<out>/<name>.parquet`` and report its columns.

    ``exports`` maps a name to its CSV files (a file or folder). A column has one type, which
    holds the fields of all files; missing fields become NULL. The report has a row per
    export and column: its place, type, fields that are not missing, and rows. See
    ``read_text`` for ``line_breaks``.
    """
    ship_package(spark)
    report = []
    for name, path in exports.items():
        raw = read_text(spark, path, line_breaks)
        profile = profile_text(raw) if raw.columns else []
        typed_from_strings(raw, inferred_schema(profile)).write.mode("overwrite").parquet(f"{out}/{name}.parquet")
        report += [(name, at, c["column_name"], c["inferred_type"], c["non_missing"], c["n_rows"]) for at, c in enumerate(profile)]
    return spark.createDataFrame(report, REPORT)
