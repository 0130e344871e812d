"""Cleaning of order lines: reject reasons, orphan orders and the clean/quarantine tables.

Each ``line_id`` is classified once, with the first reason that applies:

* ``no_order``     - its ``order_id`` has no header;
* ``unknown_item`` - its ``item_id`` (trimmed, case ignored) is not on the menu;
* ``bad_quantity`` - ``quantity`` is NULL or not positive;
* ``no_price``     - ``total_price`` is NULL.

Lines are de-duplicated by ``line_id`` (a balanced key); orphan lines are
reduced per order before the anti join with headers, so a hot order only
shuffles partial aggregates.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.kpi import money_sum
from quarry.plans.sales import distinct_lines, item_key, order_headers, sales_tables
from quarry.session import checkpoint_root

REASONS = ("no_order", "unknown_item", "bad_quantity", "no_price")


def bad_quantity(quantity: Column) -> Column:
    return quantity.isNull() | (quantity <= 0)


def reject_reason(has_order: Column, known_item: Column, quantity_bad: Column, price_missing: Column) -> Column:
    """The first reason that applies, NULL for an accepted line."""
    return (F.when(~has_order, F.lit("no_order"))
            .when(~known_item, F.lit("unknown_item"))
            .when(quantity_bad, F.lit("bad_quantity"))
            .when(price_missing, F.lit("no_price")))


def classify_lines(lines: DataFrame, orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Every distinct line with header time, menu attributes and ``reason`` (NULL when accepted)."""
    m = menu.select(item_key("item_id").alias("_item_key"), F.col("item_id").alias("menu_item_id"),
                    F.col("pizza_name").alias("item_name"), "category", "item_size")
    headers = order_headers(orders, ["order_ts"]).withColumn("_has_order", F.lit(True))
    deduped = distinct_lines(lines)
    joined = (deduped.join(headers, "order_id", "left")
              .join(m, item_key(deduped["item_id"]) == m["_item_key"], "left"))
    reason = reject_reason(F.col("_has_order").isNotNull(), F.col("_item_key").isNotNull(),
                           bad_quantity(F.col("quantity")), F.col("total_price").isNull())
    return joined.withColumn("reason", reason).drop("_has_order", "_item_key")


def line_reasons(lines: DataFrame, orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Rejected lines and the revenue they carry, per reason.

    A line's reason depends only on whether its order exists and on its own
    fields, so lines are first reduced per (order, item known, quantity bad,
    price missing) with partial aggregation; only those narrow rows meet the
    distinct order ids.
    """
    keys = menu.select(item_key("item_id").alias("_item_key"))
    d = distinct_lines(lines.select("line_id", "order_id", "item_id", "quantity", "total_price"))
    flagged = d.join(keys, item_key(d["item_id"]) == keys["_item_key"], "left").select(
        "order_id", "total_price",
        F.col("_item_key").isNotNull().alias("known"),
        bad_quantity(F.col("quantity")).alias("bad_quantity"),
        F.col("total_price").isNull().alias("no_price"))
    groups = flagged.groupBy("order_id", "known", "bad_quantity", "no_price").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("revenue"))
    ids = orders.select("order_id").distinct().withColumn("_has_order", F.lit(True))
    joined = groups.join(ids, "order_id", "left")
    reason = reject_reason(F.col("_has_order").isNotNull(), F.col("known"), F.col("bad_quantity"),
                           F.col("no_price"))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy("reason")
            .agg(F.sum("n").alias("n_lines"), money_sum("revenue").alias("revenue_at_risk")))


def order_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines and the revenue they carry, per reason."""
    return line_reasons(*sales_tables(spark, folder))


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that have lines but no header, with what their lines would add."""
    lines, orders, _ = sales_tables(spark, folder)
    per_order = distinct_lines(lines).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("total_units"),
        money_sum("total_price").alias("line_revenue"),
        F.min("added_at").alias("first_added_at"),
    )
    return per_order.join(orders.select("order_id"), "order_id", "left_anti")


CLEAN_COLUMNS = ("line_id", "order_id", "order_ts", "item_id", "item_name", "category", "item_size", "quantity",
                 "total_price")


REJECTED_COLUMNS = ("line_id", "order_id", "line_no", "item_id", "quantity", "unit_price", "total_price", "added_at",
                    "reason")


def write_by_reason(classified: DataFrame, path: str, mode: str = "errorifexists") -> tuple[DataFrame, DataFrame]:
    """Write rows without and with a ``reason`` in one job; returns the accepted and the rejected rows as written.

    They lie in the partitions ``accepted=true`` and ``accepted=false`` of ``path``, so the
    input is read once and every row lands on exactly one side. With ``mode="overwrite"``
    a rerun replaces both sides.
    """
    marked = classified.withColumn("accepted", F.col("reason").isNull())
    marked.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("accepted").parquet(path)
    table = classified.sparkSession.read.schema(marked.schema).parquet(path)
    return table.where("accepted").drop("accepted", "reason"), table.where("not accepted").drop("accepted")


def write_clean_sales(lines: DataFrame, orders: DataFrame, menu: DataFrame, path: str,
                      mode: str = "errorifexists") -> tuple[DataFrame, DataFrame]:
    """Write every distinct line to ``path``; returns the clean lines, and the rejected ones with their reason."""
    accepted, rejected = write_by_reason(classify_lines(lines, orders, menu), path, mode)
    clean = accepted.drop("item_id").withColumnRenamed("menu_item_id", "item_id")
    return clean.select(*CLEAN_COLUMNS), rejected.select(*REJECTED_COLUMNS)


def output_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for ``job`` over the data folder ``source``, so reruns replace it."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/quarry/{job}/{tag}"


def sales_clean_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the order lines into a typed sales table (and a quarantine table); returns the clean table."""
    out = output_folder(spark, "sales_clean_extract", folder)
    clean, _ = write_clean_sales(*sales_tables(spark, folder), path=out, mode="overwrite")
    return clean
