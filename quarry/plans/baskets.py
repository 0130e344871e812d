"""Pizzas that are bought together.

An order becomes a basket: the set of its pizzas, however many lines, sizes or copies it
has. Equal baskets are counted before they are taken apart, so the pairs of a favourite
combination are made once and not once per order. The pairs of one large basket are
dealt out by their first pizza, so no task makes all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.sales import known_item_lines, menu_items, order_headers, sales_tables

MEAL_DEAL_PAIRS_SQL = """
WITH item AS (
    SELECT DISTINCT l.order_id, m.pizza_name
    FROM pizza_order_lines l
    JOIN pizza_menu m ON lower(trim(l.item_id)) = lower(trim(m.item_id))
    WHERE l.order_id IN (SELECT order_id FROM pizza_orders)),
total AS (SELECT count(DISTINCT order_id) AS orders FROM item),
single AS (SELECT pizza_name, count(*) / (SELECT orders FROM total) AS share FROM item GROUP BY ALL),
pair AS (
    SELECT a.pizza_name AS pizza_a, b.pizza_name AS pizza_b, count(*) AS n_orders
    FROM item a JOIN item b ON a.order_id = b.order_id AND a.pizza_name < b.pizza_name GROUP BY ALL)
SELECT pizza_a, pizza_b, n_orders, n_orders / orders AS support, n_orders / orders / (a.share * b.share) AS lift
FROM pair, total, single a, single b
WHERE a.pizza_name = pizza_a AND b.pizza_name = pizza_b
"""


def item_pairs(baskets: DataFrame) -> DataFrame:
    """Pairs within ``baskets(items, n)``: ``item_a, item_b, n_orders, support, lift``.

    ``items`` are sorted and all different; ``n`` orders have just these. Every pair that some
    order holds comes once, the lesser item first. ``support`` is the share of orders with
    both items, and ``lift`` how many times more that is than if the two were bought
    independently.
    """
    # Each item meets itself and the items after it; (null, null) counts the orders.
    first = baskets.select("n", F.explode(F.transform("items", lambda item, at: F.struct(
        item.alias("item_a"), F.slice("items", at + 1, F.size("items")).alias("rest")))).alias("part")).select("n", "part.*")
    counted = first.repartition("item_a", "rest").select("n", "item_a", F.explode("rest").alias("item_b"))
    orders = baskets.select("n", F.lit(None).cast("string").alias("item_a"), F.lit(None).cast("string").alias("item_b"))
    together = counted.unionByName(orders).groupBy("item_a", "item_b").agg(F.sum("n").alias("n_orders"))

    # What is left has a row per pair of items at most, so it can be compared as a whole.
    alone = F.when(F.col("item_a") == F.col("item_b"), F.col("n_orders"))
    shares = together.withColumns({
        "total": F.max(F.when(F.col("item_a").isNull(), F.col("n_orders"))).over(Window.partitionBy()),
        "with_a": F.max(alone).over(Window.partitionBy("item_a")), "with_b": F.max(alone).over(Window.partitionBy("item_b"))})
    support = F.col("n_orders") / F.col("total")
    chance = (F.col("with_a") / F.col("total")) * (F.col("with_b") / F.col("total"))
    return shares.where("item_a < item_b").select("item_a", "item_b", "n_orders", support.alias("support"),
                                                  (support / chance).alias("lift"))


def meal_deal_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pizzas ordered together, with how much more often than by chance."""
    lines, orders, menu = sales_tables(spark, folder)
    sold = known_item_lines(lines, menu).select("order_id", "menu_item_id").distinct()
    named = sold.join(order_headers(orders, ()), "order_id").join(menu_items(menu), "menu_item_id")
    baskets = named.groupBy("order_id").agg(F.sort_array(F.collect_set("item_name")).alias("items"))
    pairs = item_pairs(baskets.groupBy("items").agg(F.count(F.lit(1)).alias("n")))
    return pairs.withColumnsRenamed({"item_a": "pizza_a", "item_b": "pizza_b"})
