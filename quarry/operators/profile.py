"""Table profiles: per-column summaries, shape and value frequencies.

NaN counts as missing here, as in a pandas profile (Spark's ``count`` would
count it as a value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.codes import is_missing
from quarry.operators.order import with_row_index


def _non_missing(df: DataFrame, name: str) -> F.Column:
    dtype = df.schema[name].dataType
    col = F.col(f"`{name}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.count(F.when(col.isNotNull() & ~F.isnan(col), F.lit(1)))
    return F.count(col)


def profile_columns(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type, non-missing and total count of every column.

    One aggregation pass computes every count; the result is reshaped into one
    row per column with ``inline``.
    """
    counts = [_non_missing(df, f.name).alias(f"c{i}") for i, f in enumerate(df.schema.fields)]
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), *counts)
    rows = F.array(*[
        F.struct(F.lit(i).cast("int").alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("dtype"), F.col(f"c{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)
    ])
    return agg.select(F.inline(rows), "n_rows")


def table_shape(df: DataFrame) -> DataFrame:
    """Row count (repeated rows counted) and column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"))


def value_counts(df: DataFrame, col: str, dropna: bool = True) -> DataFrame:
    """Frequency of each value, most frequent first: ``value, n, rank``.

    Missing values (NULL and NaN) are left out, or with ``dropna=False`` counted
    together as one NULL value. Equal counts rank the smaller value first (NULL
    last), so ranks are 1, 2, 3, ... The
    ranking uses the distributed row index (range-partitioned sort), not a
    single-partition window, so a high-cardinality column does not funnel into
    one task.
    """
    kept = df.where(~is_missing(col)) if dropna else df
    value = F.when(~is_missing(col), F.col(col))
    counts = kept.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranked = with_row_index(counts, [F.desc("n"), F.asc_nulls_last("value")], index="rank")
    return ranked.select("value", "n", (F.col("rank") + 1).cast("int").alias("rank"))
