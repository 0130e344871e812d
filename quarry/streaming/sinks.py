"""Streaming sink that keeps the newest row of every key.

A stateful aggregation in ``update`` mode emits the complete new value of every
group it changed. :func:`append_changes` is a ``foreachBatch`` function that
adds those rows to a folder of the micro-batch's own, and :func:`newest_rows`
reads the table back with the newest row of each key. Nothing written earlier is
ever touched, so a crash at any point loses nothing; a micro-batch that is
replayed adds the same values once more, which changes no result.

:func:`compact` writes the newest rows of all finished micro-batches into one
folder, so that readers need not go through the history. It removes nothing:
folders ``changes/batch=N`` up to the ``N`` it returns can be deleted at leisure.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import filesystem


def touched_partitions(batch: DataFrame, partition: str) -> list:
    """Distinct partition values of one micro-batch (a few dates), used as a literal scan filter."""
    return [r[0] for r in batch.select(partition).distinct().collect()]


def partition_filter(col: Column, values: list) -> Column:
    """``col`` in ``values`` (NULL matching NULL); a literal filter that prunes partitions at planning."""
    present = [v for v in values if v is not None]
    cond = col.isin(present) if present else F.lit(False)
    return cond | col.isNull() if len(present) < len(values) else cond


def append_changes(output: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function adding each batch's changed rows to the table at ``output``.

    A table belongs to one streaming checkpoint, whose batch numbers order its rows.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.hint("rebalance").write.mode("append").parquet(f"{output}/changes/batch={batch_id}")

    return append


def compacted_up_to(output: str) -> int:
    """The last micro-batch covered by a complete compaction, or -1."""
    fs, root = filesystem(f"{output}/whole")
    files = fs.get_file_info(pafs.FileSelector(root, recursive=True, allow_not_found=True))
    return max((int(posixpath.dirname(f.path).rsplit("=", 1)[1]) for f in files if f.base_name == "_SUCCESS"),
               default=-1)


def newest_rows(spark: SparkSession, output: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The newest row of every key in the table at ``output``, or as it was before a micro-batch."""
    done = compacted_up_to(output)
    rows = spark.read.parquet(f"{output}/changes").where(F.col("batch") > done)
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    if done >= 0:
        whole = spark.read.parquet(f"{output}/whole/upto={done}")
        rows = rows.unionByName(whole.withColumn("batch", F.lit(done)))
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    newest = F.max_by(F.struct(*values), "batch").alias("newest")
    return rows.groupBy(*keys).agg(newest).select(*keys, "newest.*")


def compact(spark: SparkSession, output: str, keys: Sequence[str]) -> int:
    """Gather the newest rows of all micro-batches but the last, which may still be written.

    Returns the last micro-batch covered. Readers use the result once it is complete.
    """
    last = spark.read.parquet(f"{output}/changes").agg(F.max("batch")).first()[0]
    if last - 1 > compacted_up_to(output):
        newest_rows(spark, output, keys, before=last).write.mode("append").parquet(f"{output}/whole/upto={last - 1}")
    return compacted_up_to(output)
