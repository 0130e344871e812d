"""Menu, trend and coverage reports over sales lines.

All reports build on the (order, item) rows of :mod:`quarry.plans.sales`: lines
are de-duplicated and reduced per order and item before anything else.
Rolling windows are computed by fanning each daily row out to the seven days it
contributes to and summing per target day - a distributed aggregation - rather
than a global ordered window, so no single task sees the whole calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.calendar import month_start
from quarry.operators.kpi import MONEY_SUM, money_sum
from quarry.plans.sales import in_period, order_items_of, order_totals_of, pizza_metrics, sales_tables


# ---------------------------------------------------------------- menu

def item_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Every pizza with lines: revenue, units, orders and a competition rank on each.

    The ranking windows run over one row per pizza name, a menu-sized table.
    """
    m = pizza_metrics(order_items_of(spark, folder))
    for metric, rank in (("total_revenue", "revenue_rank"), ("total_units", "units_rank"),
                         ("total_orders", "orders_rank")):
        m = m.withColumn(rank, F.rank().over(Window.orderBy(F.desc_nulls_last(metric))).cast("int"))
    return m.select("pizza_name", "total_revenue", "total_units", "total_orders",
                    "revenue_rank", "units_rank", "orders_rank")


def category_top_items(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` pizzas with the most revenue within each category.

    A per-category window limited to ``k`` rows (planned as a window group limit,
    so each task keeps at most ``k`` rows per category before the final sort).
    """
    per_pizza = (order_items_of(spark, folder)
                 .groupBy("category", F.col("item_name").alias("pizza_name"))
                 .agg(money_sum("revenue").alias("total_revenue")))
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("total_revenue"), F.asc("pizza_name"))
    return (per_pizza.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int"), "pizza_name", "total_revenue"))


def size_mix_by_pizza(spark: SparkSession, folder: str) -> DataFrame:
    """Per pizza and size: units and the size's share of the pizza's units."""
    per_size = (order_items_of(spark, folder)
                .groupBy(F.col("item_name").alias("pizza_name"), "item_size")
                .agg(F.sum("units").alias("units")))
    pizza_units = F.sum("units").over(Window.partitionBy("pizza_name"))
    share = F.when(pizza_units != 0, F.try_divide(F.col("units").cast("double"), pizza_units.cast("double")))
    return per_size.select("pizza_name", "item_size", "units", share.alias("unit_share"))


def ingredient_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Units and lines per ingredient and month.

    Lines are reduced per (item, month) first; only those few rows are fanned out
    to the item's distinct ingredients.
    """
    _, _, menu = sales_tables(spark, folder)
    per_item = (order_totals_of(spark, folder, ["menu_item_id"], header=("order_ts",))
                .where(F.col("order_ts").isNotNull())
                .groupBy("menu_item_id", month_start("order_ts").alias("month"))
                .agg(F.sum("units").alias("units"), F.sum("n_lines").alias("n_lines")))
    recipe = menu.select(F.col("item_id").alias("menu_item_id"),
                         F.explode(F.array_distinct("ingredients")).alias("ingredient"))
    return (per_item.join(recipe, "menu_item_id")
            .groupBy("ingredient", "month")
            .agg(F.sum("units").alias("units"), F.sum("n_lines").cast("bigint").alias("n_lines")))


# ---------------------------------------------------------------- trends

def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return (order_totals_of(spark, folder, header=("order_ts",))
            .where(F.col("order_ts").isNotNull())
            .groupBy(month_start("order_ts").alias("month"))
            .agg(money_sum("revenue").alias("revenue")))


def month_over_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue against the calendar month just before (by month key, not by row position).

    Each monthly row is sent to its own month and to the next calendar month;
    one group-by per month then pairs a month with the one before it. The lines
    are read once: a self-join of the monthly totals would plan the whole line
    pipeline twice, because column pruning makes the two sides differ.
    """
    cur = monthly_revenue(spark, folder)
    fanned = cur.select(F.inline(F.array(
        F.struct(F.col("month").alias("month"), F.lit(True).alias("own"), F.col("revenue").alias("revenue")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(False).alias("own"),
                 F.col("revenue").alias("revenue")))))
    paired = (fanned.groupBy("month")
              .agg(F.max("own").alias("own"),
                   F.max(F.when(F.col("own"), F.col("revenue"))).alias("revenue"),
                   F.max(F.when(~F.col("own"), F.col("revenue"))).alias("prev_revenue"))
              .where(F.col("own")))
    change = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")).cast("double")
                    / F.col("prev_revenue").cast("double") * 100.0)
    return paired.select("month", "revenue", "prev_revenue", change.alias("change_pct"))


def with_trailing_sums(daily: DataFrame, day: str, value: str, days: int = 7) -> DataFrame:
    """The rows of ``daily`` with the sum and count of non-NULL ``value`` over each day and the ``days - 1`` before it.

    Each daily row is sent to the ``days`` target days it contributes to, its own
    day flagged, and an ordinary group-by adds them up. The daily rows are not
    joined back, so their lineage is planned once.
    """
    fanned = daily.select(F.posexplode(F.sequence(F.col(day), F.date_add(F.col(day), days - 1))).alias("k", day),
                          F.col(value))
    own = F.col("k") == 0
    return (fanned.groupBy(day)
            .agg(F.max(own).alias("own"), F.max(F.when(own, F.col(value))).alias(value),
                 F.sum(value).alias(f"{value}_sum"), F.count(value).alias(f"{value}_n"))
            .where(F.col("own")).drop("own"))


def without_gaps(daily: DataFrame, day: str, value: str) -> DataFrame:
    """The rows of ``daily`` (one per date) and a row with a NULL ``value`` for each date missing in between.

    Every date fills the gap up to the next one. The window runs over one row per date.
    """
    following = F.lead(day).over(Window.orderBy(day))
    spans = daily.select(day, value, F.coalesce(F.date_sub(following, 1), F.col(day)).alias("until"))
    filled = spans.select(F.posexplode(F.sequence(F.col(day), F.col("until"))).alias("k", "d"), F.col(value))
    return filled.select(F.col("d").alias(day), F.when(F.col("k") == 0, F.col(value)).alias(value))


def daily_revenue_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue on a gap-free calendar with a trailing seven-day total."""
    daily = (order_totals_of(spark, folder, header=("order_ts",))
             .where(F.col("order_ts").isNotNull())
             .groupBy(F.to_date("order_ts").alias("order_date"))
             .agg(money_sum("revenue").alias("revenue")))
    rolled = with_trailing_sums(without_gaps(daily, "order_date", "revenue"), "order_date", "revenue")
    zero = F.lit(0).cast(MONEY_SUM)
    return rolled.select("order_date", F.coalesce(F.col("revenue"), zero).alias("revenue"),
                         F.coalesce(F.col("revenue_sum").cast(MONEY_SUM), zero).alias("revenue_7d"))


def period_coverage(spark: SparkSession, folder: str, start: str = "2024-01-01", months: int = 12) -> DataFrame:
    """Days of each month of the reporting period with and without sales lines."""
    observed = (order_totals_of(spark, folder, header=("order_ts",))
                .where(in_period("order_ts", start, months))
                .select(F.to_date("order_ts").alias("d")).distinct()
                .groupBy(F.trunc("d", "month").alias("month_start"))
                .agg(F.count(F.lit(1)).cast("int").alias("observed_days")))
    first = F.to_date(F.lit(start))
    calendar = (spark.range(1)
                .select(F.explode(F.sequence(first, F.add_months(first, months - 1),
                                             F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
                .withColumn("expected_days",
                            F.datediff(F.add_months("month_start", 1), F.col("month_start")).cast("int")))
    return (calendar.join(observed, "month_start", "left")
            .select("month_start", "expected_days",
                    F.coalesce("observed_days", F.lit(0)).alias("observed_days"),
                    (F.col("expected_days") - F.coalesce("observed_days", F.lit(0))).alias("missing_days")))
