"""Ordered row numbers and previews without funnelling a table through one task.

``with_row_index`` numbers rows 0, 1, 2, ... in a total order the caller gives:

1. range-partition the rows by the order key (Spark samples the key to balance
   the ranges) and sort within each partition;
2. count rows per partition - a tiny table of one row per partition;
3. turn the counts into running offsets and broadcast them (their size is the
   partition count, a proven bound);
4. the index is the partition's offset plus the row's position inside its
   partition, which ``monotonically_increasing_id`` encodes in its low 33 bits.

Rows with equal keys are ordered by their position in the input, a tiebreaker
taken before the shuffle, so a group of equal keys (say a third of the table
in exact copies) is split across ranges instead of landing in one task. The
range-partitioned, tagged rows are materialised once with a reliable
``checkpoint()`` in the session's checkpoint folder; steps 2 and 4 both read
that copy, so counts and positions always agree and a lost executor cannot
make them diverge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def _sort_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def with_row_index(df: DataFrame, order_by: Sequence[str | Column], index: str = "row_index",
                   partitions: int | None = None) -> DataFrame:
    """``df`` with a 0-based ``bigint`` index column first, in ``order_by`` order, with no gaps.

    ``partitions`` (default ``spark.sql.shuffle.partitions``) is the number of
    ranges; size it so one range fits a task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*_sort_cols(order_by), F.col("_tie")]
    ranged = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(n, *keys).sortWithinPartitions(*keys))
    tagged = ranged.withColumn("_rid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_rid", 33))
    checkpoint_root(spark)
    tagged = tagged.checkpoint()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    joined = tagged.join(F.broadcast(offsets), "_part", "left")
    idx = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rid").bitwiseAND(F.lit(_LOW_BITS))).cast("bigint")
    return joined.select(idx.alias(index), *[F.col(f"`{c}`") for c in df.columns])


def running_total(df: DataFrame, order_by: str, value: str, total: str, partitions: int | None = None) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows up to this one, and the row's place in that order as ``row``.

    Rows are cut into ranges of ``order_by``. Each range adds up its own rows and starts from
    the sum of the ranges before it, of which there is one number each. The ranges are
    checkpointed, so that all steps see the same ones.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, order_by).sortWithinPartitions(order_by)
    ranged = ranged.withColumn("row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("row", 33))
    checkpoint_root(spark)
    ranged = ranged.checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_part").agg(F.sum(value).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    own = F.sum(value).over(Window.partitionBy("_part").orderBy("row"))
    return ranged.join(F.broadcast(starts), "_part").withColumn(total, F.col("_start") + own).drop("_part", "_start")


def head(df: DataFrame, order_by: Sequence[str | Column], n: int = 5, index: str = "row_index") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with their 0-based position."""
    keys = _sort_cols(order_by)
    top = df.orderBy(*keys).limit(n)
    return top.select((F.row_number().over(Window.orderBy(*keys)) - 1).cast("bigint").alias(index), *df.columns)


def head_tail(df: DataFrame, order_by: Sequence[str | Column], n: int = 5, index: str = "row_index") -> DataFrame:
    """The first and last ``n`` rows with their positions; a short table appears whole, each row once.

    Both ends are distributed top-``n`` selections; the total row count is a
    scalar subquery.
    """
    keys = _sort_cols(order_by)
    total = df.agg(F.count(F.lit(1))).scalar()
    first = head(df, keys, n, index)
    desc = [k.desc() for k in keys]
    last = df.orderBy(*desc).limit(n)
    last = last.select((total - F.row_number().over(Window.orderBy(*desc))).cast("bigint").alias(index),
                       *df.columns)
    return first.unionByName(last).dropDuplicates([index])
