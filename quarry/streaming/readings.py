"""Continuous preparation of arriving hourly bike readings into an append-only prepared table.

Readings are prepared row by row (rename, rescale, decode: a stateless
projection) and exact repeats are dropped by a streaming de-duplication on
``(time, area_id)``. Its state holds one key per area and hour of readings - a
small, slowly growing set - so no watermark is needed and a repeat is dropped
however late it arrives. The Parquet file sink records committed files in its
metadata log, so with the checkpoint a restarted query writes every reading
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.prepare import prepare_bike_share
from quarry.sources.tables import BIKE_HOURS_SCHEMA
from quarry.streaming.feeds import BATCH_BYTES, parquet_feed, start


def readings_feed(spark: SparkSession, source: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    return parquet_feed(spark, BIKE_HOURS_SCHEMA, source, max_bytes_per_trigger)


def prepared_readings(feed: DataFrame) -> DataFrame:
    """Prepared readings with repeats of an earlier (time, area) reading dropped."""
    return prepare_bike_share(feed).dropDuplicates(["time", "area_id"])


def start_bike_hours_ingest(spark: SparkSession, source: str, output: str, checkpoint: str,
                            max_bytes_per_trigger: int = BATCH_BYTES, until_caught_up: bool = True) -> StreamingQuery:
    """Append every new prepared reading of ``source`` once to the Parquet table ``output``."""
    writer = (prepared_readings(readings_feed(spark, source, max_bytes_per_trigger))
              .writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return start(spark, writer, until_caught_up)


def prepared_table(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)
