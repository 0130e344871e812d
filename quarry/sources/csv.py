"""Headered CSV files: typed reads with pandas-style missing-value tokens, and exports.

Spark's CSV reader accepts one ``nullValue`` token, and a token such as ``NA``
would make an inferred numeric column a string. So files are read as strings
with the names in their header, tokens are mapped to NULL, and each column is
then cast to its type - all in JVM expressions, so the read stays one
whole-stage-codegen span per split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import ship_package

# Text that means "no value" in exported CSV files, as pandas reads them.
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
                  "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

# Timestamps are written with all six fraction digits so nothing is lost.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Types a column can be inferred as, in the order they are tried, and how their values are written.
INFERRED = {
    "bigint": r"^[+-]?[0-9]+$",
    "double": r"^(?i)[+-]?([0-9]+\.?[0-9]*|\.[0-9]+|inf(inity)?)(e[+-]?[0-9]+)?$",
    "boolean": r"^(?i)(true|false)$",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$",
}


def typed_column(col: Column, dtype: T.DataType, na_values: Sequence[str]) -> Column:
    """A string column with missing tokens as NULL, cast to ``dtype``."""
    missing = col.isNull() | col.isin(list(na_values)) if na_values else col.isNull()
    if isinstance(dtype, T.BooleanType):
        lowered = F.lower(col)
        value = F.when(lowered.isin("true", "1"), F.lit(True)).when(lowered.isin("false", "0"), F.lit(False))
        return F.when(~missing, value)
    return F.when(~missing, col).cast(dtype)


def typed_from_strings(df: DataFrame, schema: T.StructType, na_values: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Cast the string columns of ``df`` to ``schema`` (matched by name), missing tokens becoming NULL."""
    return df.select(*[typed_column(F.col(f"`{f.name}`"), f.dataType, na_values).alias(f.name)
                       for f in schema.fields])


def profile_text(raw: DataFrame, na_values: Sequence[str] = MISSING_TOKENS) -> list[dict]:
    """For every string column of ``raw``: its ``column_name``, ``inferred_type``, ``non_missing`` fields and ``n_rows``.

    All rows are read, in one pass. The type is the first of ``INFERRED`` that holds every
    field that is not missing, else string. Without any such field it is double, the type
    of a column of missing numbers.
    """
    def found(name: str) -> Column:
        value = typed_column(F.col(f"`{name}`"), T.StringType(), na_values)
        fits = [F.coalesce(F.bool_and(F.when(value.isNotNull(), value.rlike(pattern) & value.try_cast(dtype).isNotNull())),
                           F.lit(dtype == "double")) for dtype, pattern in INFERRED.items()]
        return F.struct(F.count(value).alias("n"), F.array(*fits).alias("fits"))

    row = raw.agg(F.count(F.lit(1)), *(found(name) for name in raw.columns)).first()
    return [{"column_name": name, "non_missing": column["n"], "n_rows": row[0],
             "inferred_type": next((dtype for dtype, fits in zip(INFERRED, column["fits"], strict=True) if fits), "string")}
            for name, column in zip(raw.columns, row[1:], strict=True)]


def inferred_schema(profile: list[dict]) -> T.StructType:
    """The schema that ``profile_text`` found."""
    return T.StructType([T.StructField(c["column_name"], T.DataType.fromDDL(c["inferred_type"])) for c in profile])


def read_text(spark: SparkSession, path: str | Sequence[str], line_breaks: bool = True) -> DataFrame:
    """The fields of headered CSV files as text, exactly as written; an unquoted empty field is NULL.

    With ``line_breaks`` quoted fields may hold line breaks. A record's end can then only be
    found from the start of its file, so each file is read by one task. Pass ``False`` for
    exports without such fields, and large files are split.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", line_breaks))
    header = reader.csv(path).schema
    return reader.schema(header).option("enforceSchema", False).csv(path) if header.names else reader.csv(path)


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None,
             na_values: Sequence[str] = MISSING_TOKENS, line_breaks: bool = True) -> DataFrame:
    """Read headered, comma-separated, double-quoted CSV files (a file, a folder or a list).

    Columns are found by their names in the header, in any order; further ones are
    left out, and a missing one is an error, as is a file whose header differs from
    the others'. Without a ``schema`` types are inferred from the values that are not
    missing, in all files. Files without even a header have no rows. See ``read_text``
    for ``line_breaks``.
    """
    ship_package(spark)
    raw = read_text(spark, path, line_breaks)
    if schema is None:
        return typed_from_strings(raw, inferred_schema(profile_text(raw, na_values)), na_values) if raw.columns else raw
    if not raw.columns:
        return spark.createDataFrame([], schema)
    missing = [n for n in schema.names if n not in raw.columns]
    if missing:
        raise ValueError(f"no column {', '.join(missing)} in the header of {path}: {', '.join(raw.columns)}")
    return typed_from_strings(raw, schema, na_values)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Floating-point NaN turned into NULL, so exports write it as an empty field."""
    return df.select(*[
        F.when(~F.isnan(F.col(f"`{f.name}`")), F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write headered CSV files into the folder ``path``; ``mode="overwrite"`` replaces the folder.

    NULL and NaN become empty fields; timestamps keep microseconds, and text its spaces and line breaks.
    """
    (nan_as_null(df).write.mode(mode)
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT)
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
