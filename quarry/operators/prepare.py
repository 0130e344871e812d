"""Column preparation: rename, rescale, cast and decode, and the bike-share recipe.

All of these are projections: they keep every row, add no shuffle and fuse into
one whole-stage-codegen span with the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.codes import SEASONS, WEATHER, decode_code, double_text, is_known_code, is_missing

# Raw export column names of the hourly bike readings and their readable names.
BIKE_RENAMES = {
    "timestamp": "time",
    "cnt": "count",
    "t1": "temp_real_C",
    "t2": "temp_feels_like_C",
    "hum": "humidity_percent",
    "wind_speed": "wind_speed_kph",
    "weather_code": "weather",
    "is_holiday": "is_holiday",
    "is_weekend": "is_weekend",
    "season": "season",
}

BIKE_RAW_COLUMNS = tuple(BIKE_RENAMES)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns all at once, case-sensitively, keeping their order.

    Keys absent from ``df`` are ignored. Renames are simultaneous, so swapping
    two names works (a chain of ``withColumnRenamed`` would not).
    """
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def scale_column(df: DataFrame, col: str, divisor: float = 100.0) -> DataFrame:
    """Divide ``col`` by ``divisor`` in place; NULL and NaN stay as they are."""
    return df.withColumn(col, F.col(col).cast("double") / F.lit(float(divisor)))


def cast_to_string(df: DataFrame, *cols: str) -> DataFrame:
    """Replace numeric codes by their decimal text, such as ``'3.0'``; NULL stays NULL."""
    return df.withColumns({c: double_text(c) for c in cols})


def decode(df: DataFrame, col: str, mapping: Mapping[float, str], target: str | None = None) -> DataFrame:
    """Replace codes by labels (or write them to ``target``); unknown codes, NaN and NULL give NULL."""
    return df.withColumn(target or col, decode_code(col, dict(mapping)))


def decode_with_table(df: DataFrame, col: str, codes: DataFrame, code_col: str = "code", label_col: str = "label",
                      target: str | None = None) -> DataFrame:
    """Decode ``col`` through a code table instead of a literal dictionary.

    A many-to-one left join on the numeric code, so every row stays and misses
    give NULL; the planner broadcasts the code table while it is under the
    broadcast threshold. The decoded column replaces ``col`` in place (or is
    written to ``target``).
    """
    lookup = codes.select(F.col(code_col).cast("double").alias("_code"), F.col(label_col).alias("_label"))
    lookup = lookup.dropDuplicates(["_code"])
    joined = df.join(lookup, F.col(col).cast("double") == F.col("_code"), "left")
    out_col = target or col
    cols = [F.col("_label").alias(out_col) if c == out_col else F.col(f"`{c}`") for c in df.columns]
    if out_col not in df.columns:
        cols.append(F.col("_label").alias(out_col))
    return joined.select(*cols)


def require_columns(df: DataFrame, cols, what: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{what} needs columns {missing}; got {df.columns}")


def prepare_bike_share(df: DataFrame) -> DataFrame:
    """Prepare raw hourly bike readings for reporting.

    Humidity is turned from percent into a fraction, season and weather codes
    into labels, and the columns get readable names. Every row is kept and extra
    columns pass through at the end. The input must hold the raw columns, so
    applying it twice fails instead of dividing humidity again.
    """
    require_columns(df, BIKE_RAW_COLUMNS, "prepare_bike_share")
    out = scale_column(df, "hum", 100.0)
    out = out.withColumns({
        "season": decode_code("season", SEASONS),
        "weather_code": decode_code("weather_code", WEATHER),
    })
    return rename_columns(out, BIKE_RENAMES)


def code_audit(df: DataFrame, dictionaries: Mapping[str, Mapping[float, str]]) -> DataFrame:
    """Codes that a dictionary misses: ``column_name, code, n`` over the whole table.

    One scan: each row is unpivoted to one entry per audited column, then a
    single group-by counts the non-missing codes that are not keys.
    """
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("code"),
                 is_known_code(c, dict(m)).alias("known"))
        for c, m in dictionaries.items()
    ])
    return (df.select(F.inline(entries))
            .where(~is_missing("code") & ~F.col("known"))
            .groupBy("column_name", "code")
            .agg(F.count(F.lit(1)).alias("n")))


def unmapped_codes(df: DataFrame) -> DataFrame:
    """Season and weather codes of raw bike readings that the decoding dictionaries miss."""
    return code_audit(df, {"weather_code": WEATHER, "season": SEASONS})
