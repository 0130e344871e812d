"""A gap-free hourly series from bike readings.

Readings are worked on in stretches of one area and month. A stretch finds the nearest
known values of most of its gaps itself; the gaps at its edges take the last known value
of the stretches before, or the first of those after. Only one row per stretch travels for
that, so no task ever holds a whole area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.calendar import month_start
from quarry.plans.bikes import bike_hours

MEASURES = ("cnt", "t1", "t2", "hum", "wind_speed")

BIKE_HOURS_GAP_FILL_SQL = """
WITH reading AS (SELECT DISTINCT ON (area_id, timestamp) * FROM bike_hours),
grid AS (
    SELECT area_id, timestamp FROM reading UNION
    SELECT area_id, unnest(generate_series(date_trunc('hour', min(timestamp) - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR,
                                           max(timestamp), INTERVAL 1 HOUR)) AS timestamp
    FROM reading GROUP BY area_id),
value AS (
    SELECT area_id, timestamp, name, CASE WHEN isfinite(v) THEN v END AS v, epoch_us(timestamp) AS t
    FROM (SELECT g.area_id, g.timestamp, r.cnt::DOUBLE AS cnt, r.t1, r.t2, r.hum, r.wind_speed
          FROM grid g LEFT JOIN reading r ON g.area_id = r.area_id AND g.timestamp = r.timestamp) w
    UNPIVOT INCLUDE NULLS (v FOR name IN (cnt, t1, t2, hum, wind_speed))),
near AS (
    SELECT *, last_value(CASE WHEN v IS NOT NULL THEN {'t': t, 'v': v} END IGNORE NULLS) OVER (
                  PARTITION BY area_id, name ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS a,
              first_value(CASE WHEN v IS NOT NULL THEN {'t': t, 'v': v} END IGNORE NULLS) OVER (
                  PARTITION BY area_id, name ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
    FROM value),
filled AS (
    SELECT area_id, timestamp, name, v IS NULL AND a IS NOT NULL AND b IS NOT NULL AS gap,
           CASE WHEN v IS NOT NULL THEN v ELSE a.v + (b.v - a.v) * ((t - a.t) / (b.t - a.t)) END AS v
    FROM near)
SELECT area_id, timestamp, max(v) FILTER (name = 'cnt') AS cnt, max(v) FILTER (name = 't1') AS t1,
       max(v) FILTER (name = 't2') AS t2, max(v) FILTER (name = 'hum') AS hum,
       max(v) FILTER (name = 'wind_speed') AS wind_speed, count(*) FILTER (gap)::INT AS n_filled
FROM filled GROUP BY ALL
"""


def known(value: Column) -> Column:
    """A measure as a number; NULL, NaN and infinity are all missing."""
    number = value.cast("double")
    return F.when(~F.isnan(number) & (F.abs(number) != float("inf")), number)


def hourly_grid(readings: DataFrame) -> DataFrame:
    """Every reading once, and a row without values for every full hour between an area's first and last reading."""
    ends = readings.groupBy("area_id").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    hour = F.expr("interval 1 hour")
    start = F.date_trunc("hour", F.col("first") - F.expr("interval 1 microsecond")).cast("timestamp_ntz") + hour
    # A month at a time, so that no row unfolds into more hours than that.
    months = ends.select("area_id", start.alias("start"), "last").where("start <= last").select("*", F.explode(
        F.sequence(month_start("start"), month_start("last"), F.expr("interval 1 month")).cast("array<timestamp_ntz>")).alias("month"))
    final = F.least("last", F.col("month") + F.expr("interval 1 month") - hour)
    hours = months.select("area_id", F.explode(F.sequence(F.greatest("start", "month"), final, hour)).alias("timestamp"))
    values = readings.select("area_id", "timestamp", *(known(F.col(name)).alias(name) for name in MEASURES))
    empty = hours.select("*", *(F.lit(None).cast("double").alias(name) for name in MEASURES))
    return values.unionByName(empty).groupBy("area_id", "timestamp").agg(*(F.max(name).alias(name) for name in MEASURES))


def fill_gaps(readings: DataFrame) -> DataFrame:
    """An hourly series of ``MEASURES`` per area, with gaps on the straight line between the nearest known values.

    ``n_filled`` counts the values of a row that were filled. What lies before an area's first
    or after its last known value stays NULL, and known values never change.
    """
    rows = hourly_grid(readings).withColumn("month", month_start("timestamp"))
    places = rows.select("area_id", "month", "timestamp", *(F.when(F.col(name).isNotNull(), F.struct(
        F.unix_micros(F.col("timestamp").cast("timestamp")).alias("t"), F.col(name).alias("v"))).alias(name) for name in MEASURES))

    stretch = Window.partitionBy("area_id", "month").orderBy("timestamp")
    area = Window.partitionBy("area_id").orderBy("month")
    back, on = (Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)
    edges = places.groupBy("area_id", "month").agg(
        *(F.max(name).alias(f"{name}_last") for name in MEASURES), *(F.min(name).alias(f"{name}_first") for name in MEASURES))
    around = edges.select(
        "area_id", "month",
        *(F.last(f"{name}_last", ignorenulls=True).over(area.rowsBetween(*back)).alias(f"{name}_earlier") for name in MEASURES),
        *(F.first(f"{name}_first", ignorenulls=True).over(area.rowsBetween(*on)).alias(f"{name}_later") for name in MEASURES))
    near = places.select("*", *(F.last(name, ignorenulls=True).over(stretch.rowsBetween(*back)).alias(f"{name}_before")
                                for name in MEASURES), *(
        F.first(name, ignorenulls=True).over(stretch.rowsBetween(*on)).alias(f"{name}_after") for name in MEASURES))
    joined = near.join(around, ["area_id", "month"])

    now = F.unix_micros(F.col("timestamp").cast("timestamp"))
    filled, gaps = [], F.lit(0)
    for name in MEASURES:
        a, b = F.coalesce(f"{name}_before", f"{name}_earlier"), F.coalesce(f"{name}_after", f"{name}_later")
        line = a["v"] + (b["v"] - a["v"]) * ((now - a["t"]) / (b["t"] - a["t"]))
        value = F.coalesce(F.col(name)["v"], line)
        filled.append(value.alias(name))
        gaps = gaps + (F.col(name).isNull() & value.isNotNull()).cast("int")
    return joined.select("area_id", "timestamp", *filled, gaps.cast("int").alias("n_filled"))


def bike_hours_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Hires and weather of every hour and area, gaps filled."""
    return fill_gaps(bike_hours(spark, folder))
