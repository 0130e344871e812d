"""Append-only folders of Parquet files, read as streams, and how such streams are started.

A micro-batch has fixed costs: it commits every partition of the state and writes
to the checkpoint, however few rows it brings. Micro-batches are therefore bounded by the bytes
they read, not by the number of files, so a backlog of many small files takes few of them.

State grows with the feed (every id seen, every window counted). Spark keeps it in executor memory unless told
otherwise, so :func:`start` puts it on executor disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quarry.session import ship_package

#: What one micro-batch reads of a feed at most (at least one file). Joins and counts of that much spill to disk if they must.
BATCH_BYTES = 1 << 30

DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Only a metric needs the number of rows, and counting looks up every key once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def parquet_feed(spark: SparkSession, schema: StructType, source: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """The files of the folder ``source`` as a stream of raw rows, oldest files first."""
    ship_package(spark)
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(source)


def start(spark: SparkSession, writer: DataStreamWriter, until_caught_up: bool) -> StreamingQuery:
    """Start a stream with its state on executor disk; settings that the session makes itself are kept."""
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
    added = [key for key in DISK_STATE if spark.conf.get(key, None) is None]
    for key in added:
        spark.conf.set(key, DISK_STATE[key])
    try:
        return writer.start()
    finally:
        for key in added:
            spark.conf.unset(key)
