"""How many bikes are out at once, and how many each station needs in the morning.

Hires become events: one bike more at the start, one less at the end. The events are
summed up per moment and put in order of time, and a running total over them gives the
bikes out from each moment on. Time is cut into ranges, one per task, and each range
starts from the total of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.order import running_total
from quarry.plans.trips import hires_of, trips

BIKES_OUT_AT_ONCE_SQL = """
WITH hire AS (SELECT DISTINCT rental_id, start_ts, end_ts FROM bike_trips WHERE end_ts > start_ts),
midnight AS (
    SELECT unnest(generate_series(date_trunc('day', min(start_ts)), max(end_ts), INTERVAL 1 DAY)) AS moment, 0 AS change FROM hire),
event AS (
    SELECT start_ts AS moment, 1 AS change FROM hire UNION ALL SELECT end_ts, -1 FROM hire UNION ALL FROM midnight),
level AS (SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS bikes FROM event GROUP BY moment)
SELECT moment::DATE AS ride_date, max(bikes)::BIGINT AS peak_out, arg_min(moment, (-bikes, moment)) AS peak_at
FROM level GROUP BY ALL HAVING max(bikes) > 0
"""

STATION_MORNING_STOCK_SQL = """
WITH hire AS (
    SELECT DISTINCT rental_id, start_ts, end_ts, start_station_id, end_station_id
    FROM bike_trips WHERE end_ts IS NULL OR end_ts >= start_ts),
move AS (
    SELECT start_station_id AS station_id, start_ts AS moment, 1 AS taken FROM hire UNION ALL
    SELECT end_station_id, end_ts, -1 FROM hire WHERE end_station_id IS NOT NULL AND end_ts IS NOT NULL),
level AS (SELECT *, sum(taken) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment) AS surplus FROM move)
SELECT station_id, moment::DATE AS ride_date, count(*) FILTER (taken = 1) AS departures, count(*) FILTER (taken = -1) AS arrivals,
       greatest(max(surplus), 0)::BIGINT AS bikes_needed, greatest(-min(surplus), 0)::BIGINT AS docks_needed
FROM level GROUP BY ALL
"""


def bikes_out(hires: DataFrame) -> DataFrame:
    """``moment, bikes``: how many of ``hires(start_ts, end_ts)`` are under way from each moment to the next.

    A hire is under way from its start up to, but not including, its end. There is a row for
    every moment at which a hire starts or ends, and for every midnight between the first
    and the last.
    """
    under_way = hires.where("end_ts > start_ts")
    changes = under_way.select(F.explode(F.array(
        F.struct(F.col("start_ts").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("end_ts").alias("moment"), F.lit(-1).alias("change")))).alias("event")).select("event.*")
    moments = changes.groupBy("moment").agg(F.sum("change").alias("change"))
    days = under_way.agg(F.min("start_ts").alias("first"), F.max("end_ts").alias("last")).where("first is not null").select(
        F.explode(F.sequence(F.to_date("first"), F.to_date("last")).cast("array<timestamp_ntz>")).alias("moment"),
        F.lit(0).cast("long").alias("change"))
    return running_total(moments.unionByName(days), "moment", "change", "bikes").groupBy("moment").agg(
        # A midnight at which a hire starts or ends has two rows; the later one holds the total.
        F.max_by("bikes", "row").alias("bikes"))


def bikes_out_at_once(spark: SparkSession, folder: str) -> DataFrame:
    """The most bikes out at one moment of each day, and the first such moment."""
    hires = trips(spark, folder).select("rental_id", "start_ts", "end_ts").dropDuplicates()
    peak = F.min(F.struct((-F.col("bikes")).alias("fewer"), "moment"))
    return bikes_out(hires).groupBy(F.to_date("moment").alias("ride_date")).agg(peak.alias("peak")).where("peak.fewer < 0").select(
        "ride_date", (-F.col("peak.fewer")).alias("peak_out"), F.col("peak.moment").alias("peak_at"))


def morning_stock(hires: DataFrame) -> DataFrame:
    """Per station and date: departures, arrivals, and the bikes and free docks needed at midnight to serve them all.

    ``hires(start_ts, end_ts, start_station_id, end_station_id)`` that end before they start are
    left out, and those without an end never arrive. What happens at the same moment counts
    together. The surplus of departures is followed within each hour first and then over the
    hours of a day, so a busy station's day is shared among tasks, and few rows are left of it.
    """
    moves = hires.where("end_ts is null or end_ts >= start_ts").select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_ts").alias("moment"), F.lit(1).alias("taken")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_ts").alias("moment"), F.lit(-1).alias("taken")))))
    moves = moves.where("station_id is not null and moment is not null").withColumn("hour", F.date_trunc("hour", "moment").cast("timestamp_ntz"))
    # In this order, rows of one moment share their sum.
    within = F.sum("taken").over(Window.partitionBy("station_id", "hour").orderBy("moment"))
    hours = moves.withColumn("surplus", within).groupBy("station_id", "hour").agg(
        F.count_if(F.col("taken") > 0).alias("departures"), F.count_if(F.col("taken") < 0).alias("arrivals"),
        F.max("surplus").alias("most"), F.min("surplus").alias("least")).withColumn("ride_date", F.to_date("hour"))
    earlier = Window.partitionBy("station_id", "ride_date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("departures") - F.col("arrivals")).over(earlier), F.lit(0))
    return hours.withColumn("before", before).groupBy("station_id", "ride_date").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
        F.greatest(F.max(F.col("before") + F.col("most")), F.lit(0)).alias("bikes_needed"),
        F.greatest(-F.min(F.col("before") + F.col("least")), F.lit(0)).alias("docks_needed"))


def station_morning_stock(spark: SparkSession, folder: str) -> DataFrame:
    """The bikes and free docks with which each station gets through a day without running empty or full."""
    return morning_stock(hires_of(spark, folder, ["start_ts", "end_ts", "start_station_id", "end_station_id"]))
