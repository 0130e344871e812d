"""Sales by segment: order channel, store and hour, loyalty tier, and menu items that never sold.

These reports reuse the per-(order, item) plan of :mod:`quarry.plans.sales`.
The loyalty report joins customers on ``customer_id`` after the per-order
reduction, so the join carries one row per order; guests and customers
missing from the register form one NULL tier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import iso_weekday
from quarry.operators.kpi import kpis
from quarry.plans.sales import menu_items, order_items_of, order_totals_of, sales_tables
from quarry.sources.tables import read_table


def sales_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """The five KPIs per order channel (web, app, phone, walk-in; NULL when not recorded)."""
    return kpis(order_totals_of(spark, folder, header=("channel",)), ["channel"])


def store_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per store, ISO weekday and hour of the order time, to staff each store for its own peaks."""
    totals = order_totals_of(spark, folder, header=("store_id", "order_ts"))
    return totals.groupBy("store_id", iso_weekday("order_ts").alias("weekday"),
                          F.hour("order_ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("units").alias("total_units"))


def loyalty_tier_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The five KPIs per loyalty tier of the ordering customer (NULL for guests and unknown customers)."""
    tiers = read_table(spark, folder, "diners").select("customer_id", "loyalty_tier")
    per_order = order_totals_of(spark, folder, header=("customer_id",))
    return kpis(per_order.join(tiers, "customer_id", "left"), ["loyalty_tier"])


def unsold_menu_items(spark: SparkSession, folder: str) -> DataFrame:
    """Menu items still on sale that no sales line names: candidates to drop from the menu."""
    _, _, menu = sales_tables(spark, folder)
    sold = order_items_of(spark, folder).select("menu_item_id").distinct()
    on_sale = menu_items(menu.where(F.col("retired_on").isNull()))
    return (on_sale.join(sold, "menu_item_id", "left_anti")
            .select(F.col("menu_item_id").alias("item_id"), F.col("item_name").alias("pizza_name"), "category",
                    "item_size"))
