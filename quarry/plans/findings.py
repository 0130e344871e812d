"""Headline findings tables: one row per finding, ``finding, value_text, value_number``.

Each table is read once: rows are expanded to the groups that findings rank,
and the first row of each ranking is an aggregate that every task merges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.calendar import day_name, month_name
from quarry.operators.kpi import MONEY_SUM, money_sum
from quarry.plans.sales import in_period, order_items, sales_tables
from quarry.plans.sales_quality import output_folder


def sales_findings(lines: DataFrame, orders: DataFrame, menu: DataFrame, start: str = "2024-01-01",
                   months: int = 12) -> DataFrame:
    """The sales report of the period starting ``start``.

    Five KPIs, best and worst pizza by revenue, units and orders, peak weekday
    and month by orders, and top category and size by revenue.

    All findings come from one pass over the tables. Every (order, item) row is
    expanded to its groups (all, pizza, weekday, month, category, size) and summed up per
    group at once. It counts as an order of those groups in which no earlier row of its order
    is, so only the items of one order are ever held together, not all orders of a task.
    The few group rows yield the KPIs and the first of each ranking.
    """
    items = (order_items(lines, orders, menu, header=("order_ts",))
             .where(in_period("order_ts", start, months)))
    groups = {"all": F.lit(""), "pizza": F.col("item_name"), "weekday": day_name("order_ts"),
              "month": month_name("order_ts"), "category": F.col("category"), "size": F.col("item_size")}
    earlier = Window.partitionBy("order_id").rowsBetween(Window.unboundedPreceding, -1)
    labelled = items.select("order_id", "revenue", "units", *[F.struct(label.alias("label")).alias(group) for group, label in groups.items()])
    first_rows = labelled.select("revenue", "units", *groups, *[
        (~F.array_contains(F.collect_set(group).over(earlier), F.col(group))).alias(f"new_{group}") for group in groups])
    expanded = first_rows.select("revenue", "units", F.inline(F.array(*[
        F.struct(F.lit(group).alias("group"), F.col(group)["label"].alias("label"), F.col(f"new_{group}").alias("new"))
        for group in groups])))
    per_group = expanded.groupBy("group", "label").agg(
        money_sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.count_if("new").alias("orders"))
    # Lets the KPIs exist in a period without orders.
    nothing = lines.sparkSession.range(1).select(
        F.lit("all").alias("group"), F.lit("").alias("label"), F.lit(None).cast(MONEY_SUM).alias("revenue"),
        F.lit(None).cast("bigint").alias("units"), F.lit(0).cast("bigint").alias("orders"))
    revenue, units, n = (F.col(c).cast("double") for c in ("revenue", "units", "orders"))

    def found(finding: str, value: Column, ascending: bool = False) -> Column:
        return F.struct(F.lit(finding).alias("finding"), value.alias("value"),
                        (value if ascending else -value).alias("place"))

    rankings = {"pizza": [found(f"{end}_pizza_by_{name}", value, end == "bottom")
                          for name, value in (("revenue", revenue), ("units", units), ("orders", n))
                          for end in ("top", "bottom")],
                "weekday": [found("peak_weekday", n)], "month": [found("peak_month", n)],
                "category": [found("top_category", revenue)], "size": [found("top_size", revenue)]}
    kpi_values = [found("total_revenue", revenue), found("avg_order_value", F.try_divide(revenue, n)),
                  found("total_units", units), found("total_orders", n),
                  found("avg_units_per_order", F.try_divide(units, n))]
    chosen = F.when(F.col("group") == "all", F.array(*kpi_values))
    for group, findings in rankings.items():
        chosen = chosen.when(F.col("group") == group, F.array(*findings))
    ranked = per_group.unionByName(nothing).select("group", "label", "orders", F.inline(chosen))
    first = F.min(F.struct(F.when(F.col("group") == "all", -F.col("orders")).alias("some"),
                           F.col("place").isNull().alias("missing"), "place", "label", "value"))
    text = F.when(F.col("group") != "all", F.col("first.label"))
    return (ranked.groupBy("group", "finding").agg(first.alias("first"))
            .select("finding", text.alias("value_text"), F.col("first.value").alias("value_number")))


def sales_report_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The 2024 sales report, written as a findings table and read back."""
    out = output_folder(spark, "sales_report_findings", folder)
    sales_findings(*sales_tables(spark, folder)).coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- bike findings

def _code_order(mapping) -> F.Column:
    return F.create_map(*[x for i, label in enumerate(mapping.values()) for x in (F.lit(label), F.lit(i))])


def _best(metric: Column, *ties: Column) -> Column:
    """The first row by ``metric`` (NULL last, largest first), ties by ``ties`` ascending, as a ``min`` aggregate.

    Struct order compares fields left to right with NULL first, so the minimum
    of ``(metric is NULL, -metric, *ties)`` is the top row. ``min`` merges
    partially in every task: a top-1 per group with no window and no sort.
    """
    return F.min(F.struct(metric.isNull().alias("missing"), (-metric).alias("neg"),
                          *[t.alias(f"t{i}") for i, t in enumerate(ties)]))


def bike_findings(hours: DataFrame, trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Peak hour and weekday, busiest season and weather, top start station and route.

    Each table is read once: every reading is expanded to one row per finding
    (hour, weekday, season, weather) and every hire to its start station and
    its route, then one aggregation per (finding, label) and one per finding
    pick the top rows. Only the two winning stations meet the station names.
    """
    from quarry.functions.calendar import iso_weekday
    from quarry.functions.codes import SEASONS, WEATHER, decode_code
    from quarry.plans.bikes import readings
    from quarry.plans.trips import hires

    ts = F.col("timestamp")
    season, weather = decode_code("season", SEASONS), decode_code("weather_code", WEATHER)

    def kind(finding: str, label: Column, tie: Column) -> Column:
        return F.struct(F.lit(finding).alias("finding"), label.cast("string").alias("label"),
                        tie.cast("int").alias("tie"))

    per_reading = readings(hours).select("cnt", F.inline(F.array(
        kind("peak_hour", F.hour(ts), F.hour(ts)),
        kind("peak_weekday", day_name(ts), iso_weekday(ts)),
        kind("busiest_season", season, F.element_at(_code_order(SEASONS), season)),
        kind("busiest_weather", weather, F.element_at(_code_order(WEATHER), weather)),
    )))
    averaged = F.col("finding").isin("busiest_season", "busiest_weather")
    per_label = (per_reading.where(~averaged | F.col("label").isNotNull())
                 .groupBy("finding", "label", "tie")
                 .agg(F.sum("cnt").alias("s"), F.count("cnt").alias("n")))
    metric = F.when(averaged, F.col("s") / F.col("n")).otherwise(F.col("s").cast("double"))
    reading_rows = (per_label.select("finding", "label", "tie", metric.alias("m"))
                    .groupBy("finding").agg(_best(F.col("m"), F.col("tie"), F.col("label")).alias("b"))
                    .select("finding", F.col("b.t1").alias("value_text"), (-F.col("b.neg")).alias("value_number")))

    station_type = trips.schema["end_station_id"].dataType
    per_hire = hires(trips, ["start_station_id", "end_station_id"]).select(F.inline(F.array(
        F.struct(F.lit("top_start_station").alias("finding"), F.col("start_station_id").alias("a"),
                 F.lit(None).cast(station_type).alias("b")),
        F.struct(F.lit("top_route").alias("finding"), F.col("start_station_id").alias("a"),
                 F.col("end_station_id").alias("b")),
    ))).where((F.col("finding") == "top_start_station") | F.col("b").isNotNull())
    counted = per_hire.groupBy("finding", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    best = (counted.groupBy("finding").agg(_best(F.col("n"), F.col("a"), F.col("b")).alias("w"))
            .select("finding", F.col("w.t0").alias("a"), F.col("w.t1").alias("b"), (-F.col("w.neg")).alias("n")))
    first_name = F.min(F.struct(F.col("station_name").isNull().alias("missing"), "station_name"))
    names = stations.groupBy("station_id").agg(first_name["station_name"].alias("station_name"))
    named = (best.join(names.select(F.col("station_id").alias("a"), F.col("station_name").alias("o")), "a", "left")
             .join(names.select(F.col("station_id").alias("b"), F.col("station_name").alias("d")), "b", "left"))
    text = F.when(F.col("finding") == "top_route", F.concat_ws(" → ", "o", "d")).otherwise(F.col("o"))
    hire_rows = named.select("finding", text.alias("value_text"), F.col("n").cast("double").alias("value_number"))
    return reading_rows.unionByName(hire_rows)


def bike_usage_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Headline bike findings, written as a findings table and read back."""
    from quarry.sources.tables import read_table
    out = output_folder(spark, "bike_usage_findings", folder)
    bike_findings(read_table(spark, folder, "bike_hours"), read_table(spark, folder, "bike_trips"),
                  read_table(spark, folder, "bike_stations")).coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
