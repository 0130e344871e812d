"""The bike hire feed: de-duplication, flows, durations, routes, feed quality and cleaning.

The feed re-sends some hires as exact copies, so reports first keep each
``rental_id`` once (one shuffle of the needed columns, with map-side partial
de-duplication). Station lookups join ``bike_stations``, a fixed dimension table
that the planner broadcasts under ``spark.sql.autoBroadcastJoinThreshold``.
Station counts aggregate partially before their shuffle, so the hub station
(a tenth of all hires) never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.calendar import iso_weekday
from quarry.functions.text import squeezed
from quarry.plans.sales_quality import output_folder, write_by_reason
from quarry.sources.tables import read_table

MICROS_PER_HOUR = 3600 * 1_000_000


def trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bike_trips")


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bike_stations")


def hires(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each ``rental_id`` once, with ``columns`` (all by default).

    Re-sent copies are identical rows, so distinct rows of ``rental_id`` plus
    the needed columns are distinct hires. Grouping on the columns themselves
    keeps the de-duplication a key-only hash aggregate, lets the scan read only
    those columns, and collapses copies map-side before the shuffle.
    """
    cols = list(raw.columns) if columns is None else ["rental_id", *[c for c in columns if c != "rental_id"]]
    return raw.select(*cols).dropDuplicates()


def hires_of(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    return hires(trips(spark, folder), columns)


# ---------------------------------------------------------------- routes and flows

def route_counts(h: DataFrame) -> DataFrame:
    return (h.where(F.col("end_station_id").isNotNull())
            .groupBy(F.col("start_station_id").alias("origin_id"), F.col("end_station_id").alias("destination_id"))
            .agg(F.count(F.lit(1)).alias("n_trips")))


def popular_routes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent origin-destination pairs with canonical station names."""
    top = (route_counts(hires_of(spark, folder, ["start_station_id", "end_station_id"]))
           .orderBy(F.desc("n_trips"), F.asc("origin_id"), F.asc("destination_id")).limit(k))
    names = stations(spark, folder).select("station_id", "station_name")
    o = names.select(F.col("station_id").alias("origin_id"), F.col("station_name").alias("origin_name"))
    d = names.select(F.col("station_id").alias("destination_id"), F.col("station_name").alias("destination_name"))
    w = Window.orderBy(F.desc("n_trips"), F.asc("origin_id"), F.asc("destination_id"))
    return (top.join(o, "origin_id", "left").join(d, "destination_id", "left")
            .select(F.row_number().over(w).alias("rank"), "origin_id", "origin_name", "destination_id",
                    "destination_name", "n_trips"))


def approx_top_routes(spark: SparkSession, folder: str, k: int = 10, capacity: int = 10_000) -> DataFrame:
    """Approximate ``k`` most frequent routes from one sketch of at most ``capacity`` counters per task.

    An estimate is off by at most ``3.5 / capacity`` of all hires. The sketch counts
    plain values only, so a route is counted as the text of its two station ids.
    """
    h = hires_of(spark, folder, ["start_station_id", "end_station_id"]).where(F.col("end_station_id").isNotNull())
    routes = h.select(F.concat(F.coalesce(F.col("start_station_id").cast("string"), F.lit("")), F.lit(" "),
                               F.col("end_station_id").cast("string")).alias("route"))
    top = routes.select(F.expr(f"inline(approx_top_k(route, {int(k)}, {int(capacity)}))"))
    ids = F.split("item", " ")
    return top.select(ids[0].try_cast("bigint").alias("origin_id"), ids[1].try_cast("bigint").alias("destination_id"),
                      F.col("count").alias("n_trips_est"))


def station_flow_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Departures, arrivals and net flow per station, in one pass over the hires."""
    h = hires_of(spark, folder, ["start_station_id", "end_station_id"])
    moves = h.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    ))).where(F.col("station_id").isNotNull())
    flows = moves.groupBy("station_id").agg(F.sum("dep").cast("bigint").alias("departures"),
                                            F.sum("arr").cast("bigint").alias("arrivals"))
    st = stations(spark, folder).select("station_id", "station_name")
    dep = F.coalesce("departures", F.lit(0)).cast("bigint")
    arr = F.coalesce("arrivals", F.lit(0)).cast("bigint")
    return (st.join(flows, "station_id", "full")
            .select("station_id", "station_name", dep.alias("departures"), arr.alias("arrivals"),
                    (arr - dep).alias("net_flow")))


def rides_by_hour_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Hires per ISO weekday and hour of start, with the members' share."""
    h = hires_of(spark, folder, ["start_ts", "member_type"])
    members = F.count(F.when(F.col("member_type") == "member", 1))
    return h.groupBy(iso_weekday("start_ts").alias("weekday"), F.hour("start_ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_trips"), (members / F.count(F.lit(1))).cast("double").alias("member_share"))


# ---------------------------------------------------------------- durations

def valid_duration() -> F.Column:
    return F.when(F.col("duration_s") >= 0, F.col("duration_s"))


def trip_duration_by_station(spark: SparkSession, folder: str) -> DataFrame:
    h = hires_of(spark, folder, ["start_station_id", "duration_s"])
    v = valid_duration()
    return (h.groupBy("start_station_id")
            .agg(F.count(F.lit(1)).alias("n_trips"), F.count(v).alias("n_valid"),
                 F.avg(v).alias("mean_duration_s"), F.max(v).alias("max_duration_s"))
            .withColumn("n_invalid", F.col("n_trips") - F.col("n_valid")))


def approx_trip_duration_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of valid durations per start station (rank error 1/accuracy)."""
    h = hires_of(spark, folder, ["start_station_id", "duration_s"]).where(F.col("duration_s") >= 0)
    q = F.percentile_approx("duration_s", [0.5, 0.9], accuracy)
    return (h.groupBy("start_station_id")
            .agg(F.count(F.lit(1)).alias("n_valid"), q.alias("q"))
            .select("start_station_id", "n_valid", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s")))


# ---------------------------------------------------------------- feed quality

def trip_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Rental ids delivered more than once, with their row counts."""
    return (trips(spark, folder).groupBy("rental_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def late_trip_arrivals(spark: SparkSession, folder: str, late_hours: int = 24) -> DataFrame:
    """Hires reaching the feed more than a day after they ended (or started, if never returned)."""
    h = hires_of(spark, folder, ["start_ts", "end_ts", "loaded_at"])
    delay = F.timestamp_diff("MICROSECOND", F.coalesce("end_ts", "start_ts"), F.col("loaded_at"))
    return (h.select(F.to_date("start_ts").alias("start_date"), delay.alias("delay"))
            .groupBy("start_date")
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.count(F.when(F.col("delay") > late_hours * MICROS_PER_HOUR, 1)).alias("n_late"),
                 (F.max("delay") / MICROS_PER_HOUR).alias("max_delay_hours"))
            .select("start_date", "n_trips", "n_late",
                    (F.col("n_late") / F.col("n_trips")).cast("double").alias("late_share"), "max_delay_hours"))


def station_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Typed station names that differ from the canonical name, per station.

    Occurrences are first counted per distinct (station, typed name), so the
    Unicode normalisation runs once per distinct spelling, not once per hire.
    """
    h = hires_of(spark, folder, ["start_station_id", "start_station_name", "end_station_id", "end_station_name"])
    occ = h.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_station_name").alias("typed")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_station_name").alias("typed")),
    ))).where(F.col("station_id").isNotNull())
    spellings = occ.groupBy("station_id", "typed").agg(F.count(F.lit(1)).alias("n"))
    st = stations(spark, folder).select("station_id", "station_name")
    j = spellings.join(st, "station_id", "left")
    exact = F.col("typed").eqNullSafe(F.col("station_name"))
    loose = F.coalesce(squeezed("typed").eqNullSafe(squeezed("station_name")) & F.col("station_name").isNotNull(),
                       F.lit(False))
    return (j.groupBy("station_id")
            .agg(F.count("typed").alias("n_variants"),
                 F.sum(F.when(~exact, F.col("n")).otherwise(0)).cast("bigint").alias("n_differ"),
                 F.sum(F.when(~loose, F.col("n")).otherwise(0)).cast("bigint").alias("n_unmatched")))


# ---------------------------------------------------------------- cleaning

CLEAN_TRIP_COLUMNS = ("rental_id", "bike_id", "start_ts", "end_ts", "duration_s", "start_station_id",
                      "end_station_id", "member_type", "bike_type")


def classify_hires(raw: DataFrame) -> DataFrame:
    h = hires(raw)
    reason = (F.when(F.col("end_ts").isNull(), F.lit("not_returned"))
              .when(F.col("end_ts") < F.col("start_ts"), F.lit("ends_before_start")))
    return h.withColumn("reason", reason)


def write_clean_trips(raw: DataFrame, path: str, mode: str = "errorifexists") -> tuple[DataFrame, DataFrame]:
    """Write every distinct hire to ``path``; returns the possible hires, and the impossible ones with their reason.

    Durations of possible hires are recomputed from the timestamps in whole seconds.
    """
    seconds = F.timestamp_diff("SECOND", F.col("start_ts"), F.col("end_ts")).cast("bigint")
    duration = F.when(F.col("reason").isNull(), seconds).otherwise(F.col("duration_s"))
    clean, rejected = write_by_reason(classify_hires(raw).withColumn("duration_s", duration), path, mode)
    return clean.select(*CLEAN_TRIP_COLUMNS), rejected


def bike_trips_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the hire feed into a hire table (and a quarantine table); returns the clean table."""
    out = output_folder(spark, "bike_trips_clean", folder)
    clean, _ = write_clean_trips(trips(spark, folder), out, mode="overwrite")
    return clean


# ---------------------------------------------------------------- fleet position

def station_idle_bikes(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes standing at each station: their latest hire ended there and none started since.

    ``station_id, station_name, parked_bikes, idle_since`` (the earliest return
    among them, the longest-standing bike). A bike's latest hire is the one
    with the latest start (then the larger ``rental_id``); bikes whose latest
    hire is not returned are out and left out. The per-bike step is a
    ``max_by`` aggregate, so a bike with a huge history merges partial results.
    """
    h = hires_of(spark, folder, ["bike_id", "start_ts", "end_ts", "end_station_id"])
    last = (h.groupBy("bike_id")
            .agg(F.max_by(F.struct("end_station_id", "end_ts"), F.struct("start_ts", "rental_id")).alias("last"))
            .select("bike_id", F.col("last.end_station_id").alias("station_id"), F.col("last.end_ts").alias("end_ts"))
            .where(F.col("station_id").isNotNull() & F.col("end_ts").isNotNull()))
    parked = last.groupBy("station_id").agg(F.count(F.lit(1)).alias("parked_bikes"),
                                            F.min("end_ts").alias("idle_since"))
    names = stations(spark, folder).select("station_id", "station_name")
    return parked.join(names, "station_id", "left").select("station_id", "station_name", "parked_bikes", "idle_since")
