"""Pizzas for customers to try, learned from customers with similar taste.

The model holds, for each pizza, the share of its customers who also had another one. A
customer's untried pizzas are scored by these shares, added up over the pizzas that the
customer had. The taste of all customers together counts a little too, so that every
pizza gets a score. Customers who had the same pizzas get the same suggestions, which are
worked out once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.baskets import item_pairs
from quarry.plans.sales import known_item_lines, menu_items, order_headers, sales_tables
from quarry.plans.sales_quality import output_folder

#: Suggestions are learned from orders before this moment.
BEFORE = "2024-10-01 00:00:00"
#: What the share of all customers counts, next to the shares among those of one pizza.
EVERYBODY = 0.1


def tastes(lines: DataFrame, orders: DataFrame, menu: DataFrame, before: str = BEFORE) -> DataFrame:
    """``customer_id, items``: the pizzas, all sizes together, that each customer ordered before a moment, sorted."""
    past = orders.where(F.col("customer_id").isNotNull() & (F.col("order_ts") < F.to_timestamp_ntz(F.lit(before))))
    sold = known_item_lines(lines, menu).select("order_id", "menu_item_id").distinct()
    named = sold.join(order_headers(past, ("customer_id",)), "order_id").join(menu_items(menu), "menu_item_id")
    return named.groupBy("customer_id").agg(F.sort_array(F.collect_set("item_name")).alias("items"))


def learn_tastes(groups: DataFrame) -> DataFrame:
    """``liked, item, share``: of the customers who had ``liked``, the share who had ``item``.

    ``groups(items, n)`` are sets of pizzas and their numbers of customers. A NULL ``liked``
    stands for all customers.
    """
    alone = groups.select("n", F.explode("items").alias("item")).groupBy("item").agg(F.sum("n").alias("n_item"))
    total = groups.agg(F.sum("n")).scalar()
    pairs = item_pairs(groups).select("n_orders", F.inline(F.array(
        F.struct(F.col("item_a").alias("liked"), F.col("item_b").alias("item")),
        F.struct(F.col("item_b").alias("liked"), F.col("item_a").alias("item")))))
    shares = pairs.join(alone.withColumnRenamed("item", "liked"), "liked").select("liked", "item", (F.col("n_orders") / F.col("n_item")).alias("share"))
    return shares.unionByName(alone.select(F.lit(None).cast("string").alias("liked"), "item", (F.col("n_item") / total).alias("share")))


def suggest(groups: DataFrame, model: DataFrame, most: int = 3) -> DataFrame:
    """``items, rank, pizza_name``: the ``most`` likeliest pizzas outside each of the sets ``groups(items)``.

    Equal scores rank by name. There are fewer only if a set leaves fewer.
    """
    liked = groups.select("items", F.explode(F.concat("items", F.array(F.lit(None).cast("string")))).alias("had"))
    scores = liked.join(model, F.col("had").eqNullSafe(F.col("liked"))).where(~F.array_contains("items", F.col("item"))).groupBy("items", "item").agg(
        F.sum(F.when(F.col("liked").isNull(), EVERYBODY).otherwise(1.0) * F.col("share")).alias("score"))
    # Sums of the same numbers in another order may differ in their last digits.
    best = F.array_sort(F.collect_list(F.struct((-F.round("score", 9)).alias("score"), "item")))
    ranked = scores.groupBy("items").agg(F.slice(best, 1, most).alias("best"))
    return ranked.select("items", F.posexplode("best").alias("at", "found")).select(
        "items", (F.col("at") + 1).alias("rank"), F.col("found.item").alias("pizza_name"))


def pizza_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Three pizzas for each customer that they have not had yet. Saves the model."""
    out = output_folder(spark, "pizza_suggestions", folder)
    tastes(*sales_tables(spark, folder)).write.mode("overwrite").parquet(f"{out}/tastes")
    customers = spark.read.schema("customer_id long, items array<string>").parquet(f"{out}/tastes")
    groups = customers.groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    learn_tastes(groups).write.mode("overwrite").parquet(f"{out}/model")
    model = spark.read.schema("liked string, item string, share double").parquet(f"{out}/model")
    return customers.join(suggest(groups, model), "items").select("customer_id", "rank", "pizza_name")
