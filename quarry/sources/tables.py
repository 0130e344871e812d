"""Parquet tables of a data folder, and their schemas.

A data folder holds one ``<name>.parquet`` per table. Reads are lazy, so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.session import ship_package

BIKE_HOURS_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("t1", T.DoubleType()),
    T.StructField("t2", T.DoubleType()),
    T.StructField("hum", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("weather_code", T.DoubleType()),
    T.StructField("is_holiday", T.DoubleType()),
    T.StructField("is_weekend", T.DoubleType()),
    T.StructField("season", T.DoubleType()),
    T.StructField("area_id", T.LongType()),
])

BIKE_TRIPS_SCHEMA = T.StructType([
    T.StructField("rental_id", T.LongType()),
    T.StructField("bike_id", T.LongType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("end_ts", T.TimestampNTZType()),
    T.StructField("duration_s", T.LongType()),
    T.StructField("start_station_id", T.LongType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("end_station_id", T.LongType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("member_type", T.StringType()),
    T.StructField("bike_type", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

PIZZA_ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_ts", T.TimestampNTZType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("synced_at", T.TimestampNTZType()),
])

PIZZA_ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DecimalType(9, 2)),
    T.StructField("total_price", T.DecimalType(18, 2)),
    T.StructField("added_at", T.TimestampNTZType()),
])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
