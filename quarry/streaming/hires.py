"""Hire-feed streams: hourly hires per station and sliding one-hour departure counts.

The feed is read in arrival order. Re-sent copies are dropped by a stateful
de-duplication on ``rental_id`` and counted per (station, window) by a stateful
aggregation. By default neither has a watermark: every hire id and every
window's count stay in the state store (RocksDB, on executor disk, partitioned
by key), so a hire or a copy arriving any time later is still counted exactly
once, in the window it started in.

With ``lateness`` (such as ``"30 days"``) both operators are watermarked on
start time and their state is bounded, at the price of dropping rows that
arrive more than ``lateness`` behind the newest start seen.

Counts per (station, window) are emitted in ``update`` mode and added to a table that
keeps the newest count of each (:mod:`quarry.streaming.sinks`), so late hires update
earlier windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.calendar import instant_to_ntz, ntz_to_instant
from quarry.sources.tables import BIKE_TRIPS_SCHEMA
from quarry.streaming.feeds import BATCH_BYTES, parquet_feed, start
from quarry.streaming.sinks import append_changes, newest_rows

LATENESS: str | None = None
KEYS = ("start_station_id", "window_start")


def hire_feed(spark: SparkSession, source: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """The hire feed folder as a stream of raw rows, oldest files first."""
    return parquet_feed(spark, BIKE_TRIPS_SCHEMA, source, max_bytes_per_trigger)


def distinct_hires(feed: DataFrame, lateness: str | None = LATENESS) -> DataFrame:
    """Each hire once, with ``event_time``, the start as an instant (windows need instants)."""
    events = feed.withColumn("event_time", ntz_to_instant("start_ts"))
    if lateness is None:
        return events.dropDuplicates(["rental_id"])
    return events.withWatermark("event_time", lateness).dropDuplicates(["rental_id", "event_time"])


def hourly_station_hires(feed: DataFrame, lateness: str | None = LATENESS) -> DataFrame:
    """Hires and electric hires per start station and hour of start (a streaming aggregate)."""
    h = distinct_hires(feed, lateness)
    g = h.groupBy("start_station_id", F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count(F.when(F.col("bike_type") == "electric", 1)).alias("n_electric"))
    return g.select("start_station_id", instant_to_ntz(F.col("w.start")).alias("window_start"), "n_trips", "n_electric")


def sliding_station_departures(feed: DataFrame, lateness: str | None = LATENESS, length: str = "1 hour",
                               every: str = "15 minutes") -> DataFrame:
    """Departures per start station in windows of ``length`` starting every ``every`` (a streaming aggregate)."""
    h = distinct_hires(feed, lateness)
    g = h.groupBy("start_station_id", F.window("event_time", length, every).alias("w")).agg(
        F.count(F.lit(1)).alias("departures"))
    return g.select("start_station_id", instant_to_ntz(F.col("w.start")).alias("window_start"), "departures")


def _run(spark: SparkSession, counts: DataFrame, output: str, checkpoint: str, until_caught_up: bool) -> StreamingQuery:
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(append_changes(output))
              .option("checkpointLocation", checkpoint))
    return start(spark, writer, until_caught_up)


def start_hourly_rides(spark: SparkSession, source: str, output: str, checkpoint: str, lateness: str | None = LATENESS,
                       max_bytes_per_trigger: int = BATCH_BYTES, until_caught_up: bool = True) -> StreamingQuery:
    """Keep ``output`` current with hourly hires per station from the feed at ``source``."""
    counts = hourly_station_hires(hire_feed(spark, source, max_bytes_per_trigger), lateness)
    return _run(spark, counts, output, checkpoint, until_caught_up)


def start_station_departures(spark: SparkSession, source: str, output: str, checkpoint: str,
                             lateness: str | None = LATENESS, max_bytes_per_trigger: int = BATCH_BYTES,
                             until_caught_up: bool = True) -> StreamingQuery:
    """Keep ``output`` current with sliding one-hour departures per station."""
    counts = sliding_station_departures(hire_feed(spark, source, max_bytes_per_trigger), lateness)
    return _run(spark, counts, output, checkpoint, until_caught_up)


def hourly_rides_table(spark: SparkSession, output: str) -> DataFrame:
    return newest_rows(spark, output, KEYS)


def station_departures_table(spark: SparkSession, output: str) -> DataFrame:
    return newest_rows(spark, output, KEYS)
