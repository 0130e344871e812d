"""Hourly bike readings: preparation, profiling, previews and demand reports.

Raw readings carry the export's names (``timestamp, cnt, t1, t2, hum, wind_speed,
weather_code, is_holiday, is_weekend, season``) plus ``area_id``. Rows equal in
``(area_id, timestamp)`` are exact copies, so demand reports de-duplicate on
that key (one shuffle, with map-side partial de-duplication) and every later
aggregation is a partial/final hash aggregate over a handful of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.calendar import day_name, iso_weekday, month_start
from quarry.functions.codes import SEASONS, WEATHER, decode_code, is_missing
from quarry.operators import prepare, profile
from quarry.operators.order import head, head_tail, with_row_index
from quarry.plans.sales_reports import with_trailing_sums
from quarry.sources.tables import read_table

RAW_ORDER = ("timestamp", "area_id")
PREPARED_ORDER = ("time", "area_id")


def bike_hours(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bike_hours")


def readings(raw: DataFrame) -> DataFrame:
    """Readings with exact repeated rows kept once."""
    return raw.dropDuplicates(["area_id", "timestamp"])


# ---------------------------------------------------------------- preparation

def bike_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared bike rows: readable names, humidity as a fraction, decoded labels."""
    return prepare.prepare_bike_share(bike_hours(spark, folder))


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings with readable column names, values unchanged."""
    return prepare.rename_columns(bike_hours(spark, folder), prepare.BIKE_RENAMES)


def scale_humidity(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings with humidity as a fraction."""
    return prepare.scale_column(bike_hours(spark, folder), "hum", 100.0)


def cast_codes_to_string(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings with the weather and season codes as text such as '3.0'."""
    return prepare.cast_to_string(bike_hours(spark, folder), "weather_code", "season")


def decode_season(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings with season codes replaced by season names."""
    return prepare.decode(bike_hours(spark, folder), "season", SEASONS)


def decode_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings with weather codes replaced by weather descriptions."""
    return prepare.decode(bike_hours(spark, folder), "weather_code", WEATHER)


def unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Season and weather codes of the whole table that the dictionaries miss."""
    return prepare.unmapped_codes(bike_hours(spark, folder))


# ---------------------------------------------------------------- profiling and previews

def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_columns(bike_hours(spark, folder))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_shape(bike_hours(spark, folder))


def weather_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(bike_hours(spark, folder), "weather_code")


def season_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(bike_hours(spark, folder), "season")


def preview_head(spark: SparkSession, folder: str) -> DataFrame:
    """First five prepared rows in time order, with their positions."""
    return head(bike_prepare(spark, folder), list(PREPARED_ORDER), 5)


def preview_head_tail(spark: SparkSession, folder: str) -> DataFrame:
    """First and last five raw rows in time order, with their positions."""
    return head_tail(bike_hours(spark, folder), list(RAW_ORDER), 5)


def row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with its 0-based position in time order."""
    return with_row_index(bike_hours(spark, folder), list(RAW_ORDER))


# ---------------------------------------------------------------- demand

def _demand(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("cnt").alias("total_rides"),
        F.avg("cnt").alias("avg_rides_per_reading"),
    )


def peak_usage_times(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of the day ranked by total rides (ties share a rank; the ranking runs over 24 rows)."""
    per_hour = (readings(bike_hours(spark, folder))
                .groupBy(F.hour("timestamp").cast("int").alias("hour"))
                .agg(F.sum("cnt").alias("total_rides")))
    return per_hour.withColumn("rank", F.rank().over(Window.orderBy(F.desc_nulls_last("total_rides"))).cast("int"))


def rides_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    r = readings(bike_hours(spark, folder))
    return _demand(r, decode_code("weather_code", WEATHER).alias("weather"))


def rides_by_season(spark: SparkSession, folder: str) -> DataFrame:
    r = readings(bike_hours(spark, folder))
    return _demand(r, decode_code("season", SEASONS).alias("season"))


def rides_by_temperature_band(spark: SparkSession, folder: str) -> DataFrame:
    """Demand per five-degree band of air temperature (NULL and NaN form one NULL band)."""
    r = readings(bike_hours(spark, folder))
    band = F.when(~is_missing("t1"), (F.floor(F.col("t1") / 5.0) * 5.0).cast("double"))
    return _demand(r, band.alias("band_low"))


def holiday_weekend_usage(spark: SparkSession, folder: str) -> DataFrame:
    r = readings(bike_hours(spark, folder))
    return _demand(r, "is_holiday", "is_weekend")


def rolling_daily_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rides and the mean over the trailing seven dates that have readings."""
    daily = (readings(bike_hours(spark, folder))
             .groupBy(F.to_date("timestamp").alias("ride_date"))
             .agg(F.sum("cnt").alias("rides")))
    avg = F.when(F.col("rides_n") > 0, F.col("rides_sum").cast("double") / F.col("rides_n"))
    return with_trailing_sums(daily, "ride_date", "rides").select("ride_date", "rides", avg.alias("rides_7d_avg"))


def bike_hours_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Missing hours per area and month, from each area's first to its last month.

    Readings are reduced to one row per observed (area, month); each of those
    rows then fills the months up to the area's next observed month (a lead
    over at most a few hundred months per area), so the table is read once and
    nothing is joined back.
    """
    r = bike_hours(spark, folder).select("area_id", "timestamp").where(F.col("timestamp").isNotNull())
    observed = (r.groupBy("area_id", month_start("timestamp").alias("month_start"))
                .agg(F.countDistinct("timestamp").cast("int").alias("observed_hours")))
    following = F.lead("month_start").over(Window.partitionBy("area_id").orderBy("month_start"))
    last_gap = F.coalesce(F.add_months(following, -1), F.col("month_start"))
    filled = (observed.select("area_id", "observed_hours", "month_start", last_gap.alias("last"))
              .select("area_id", "observed_hours",
                      F.posexplode(F.sequence("month_start", "last", F.expr("INTERVAL 1 MONTH")))
                      .alias("k", "month_start")))
    expected = (F.datediff(F.add_months("month_start", 1), F.col("month_start")) * 24).cast("int")
    seen = F.when(F.col("k") == 0, F.col("observed_hours")).otherwise(F.lit(0))
    return filled.select("area_id", "month_start", expected.alias("expected_hours"), seen.alias("observed_hours"),
                         (expected - seen).alias("missing_hours"))
