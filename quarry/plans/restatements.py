"""How reported sales of a day change while its late orders and lines still arrive.

Each line is added to its order's sums of the date on which it was added; these narrow
rows then meet the order's header and are dated by whichever of the two arrived later.
Running totals go over one row per day of sale and day of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.kpi import money_sum, per_order
from quarry.plans.sales import distinct_lines, known_item_lines, order_headers, sales_tables

SALES_RESTATEMENTS_SQL = """
WITH line AS (SELECT DISTINCT line_id, order_id, item_id, quantity, total_price, added_at FROM pizza_order_lines),
header AS (SELECT DISTINCT order_id, order_ts, synced_at FROM pizza_orders WHERE order_ts IS NOT NULL),
sale AS (
    SELECT order_id, order_ts::DATE AS order_date, greatest(added_at, synced_at)::DATE AS known_on, quantity, total_price
    FROM line JOIN header USING (order_id) JOIN pizza_menu m ON lower(trim(line.item_id)) = lower(trim(m.item_id))),
day AS (SELECT DISTINCT order_date, known_on FROM sale),
report AS (
    SELECT d.order_date, d.known_on, sum(total_price)::DECIMAL(28,2) AS total_revenue, sum(quantity)::BIGINT AS total_units,
           count(DISTINCT order_id) AS total_orders
    FROM day d JOIN sale s ON s.order_date = d.order_date AND s.known_on <= d.known_on GROUP BY ALL),
final AS (SELECT order_date, arg_max(coalesce(total_revenue, 0), known_on) AS revenue FROM report GROUP BY ALL)
SELECT report.*, total_revenue::DOUBLE / nullif(revenue, 0)::DOUBLE AS revenue_share FROM report JOIN final USING (order_date)
"""


def restatements(lines: DataFrame, orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Per day of sale and day on which more of its sales became known: what a report made that evening shows.

    ``revenue_share`` is the part of the latest known revenue. Sums over no values are NULL, and so
    is a share of no revenue.
    """
    known = distinct_lines(known_item_lines(lines, menu).select(
        "line_id", "order_id", F.to_date("added_at").alias("added_on"), "quantity", "total_price"))
    dated = per_order(known, ["added_on"]).join(order_headers(orders.where("order_ts is not null"), ("order_ts", "synced_at")), "order_id")
    arrivals = dated.groupBy("order_id", F.to_date("order_ts").alias("order_date"),
                             F.greatest("added_on", F.to_date("synced_at")).alias("known_on")).agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    # An order counts from the first date on which one of its lines is known.
    first = F.min("known_on").over(Window.partitionBy("order_id"))
    days = arrivals.withColumn("new", (F.col("known_on") == first).cast("long")).groupBy("order_date", "known_on").agg(
        money_sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.sum("new").alias("orders"))
    so_far, ever = Window.partitionBy("order_date").orderBy("known_on"), Window.partitionBy("order_date")
    totals = days.select("order_date", "known_on", F.sum("revenue").over(so_far).cast("decimal(28,2)").alias("total_revenue"),
                         F.sum("units").over(so_far).alias("total_units"), F.sum("orders").over(so_far).alias("total_orders"),
                         F.sum("revenue").over(ever).alias("latest"))
    share = F.try_divide(F.col("total_revenue").cast("double"), F.col("latest").cast("double"))
    return totals.withColumn("revenue_share", share).drop("latest")


def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each day's reported sales grew as its late orders reached head office."""
    return restatements(*sales_tables(spark, folder))
