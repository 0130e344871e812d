"""Sales KPIs, contributions and rankings over order-line data.

The KPIs are revenue (sum of ``total_price``), units (sum of ``quantity``),
orders (distinct ``order_id``), average order value (revenue / orders) and
units per order (units / orders).

Distinct order counts are computed without a distinct aggregate: lines are
first reduced to one row per order and group (:func:`per_order`), so an order
count becomes a plain ``count(*)``. When the input is already partitioned by
``order_id`` (as the sales-line plans are) that reduction needs no shuffle, and
the only remaining shuffle carries one small partial aggregate per group, so a
hot group (one item on a third of all lines) never lands on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KPI_COLUMNS = ("total_revenue", "avg_order_value", "total_units", "total_orders", "avg_units_per_order")

# Sums of decimal(18,2) line prices keep two decimals and ten more integer digits.
MONEY_SUM = "decimal(28,2)"


def money_sum(col: str) -> Column:
    """Sum of a money column as ``decimal(28,2)``; NULL over no values."""
    return F.sum(col).cast(MONEY_SUM)


def per_order(lines: DataFrame, by: Sequence[str | Column] = (), order_key: str = "order_id",
              price: str = "total_price", quantity: str = "quantity") -> DataFrame:
    """One row per order and group: ``revenue``, ``units`` and ``n_lines`` of its lines.

    A sum over no non-NULL values is NULL, as in SQL.
    """
    return lines.groupBy(order_key, *by).agg(
        F.sum(price).alias("revenue"),
        F.sum(quantity).alias("units"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def kpis(orders: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """The five KPIs from :func:`per_order` rows, one row overall or per group.

    Orders are the rows, so each group recounts its own orders. Ratios are
    doubles and NULL when there are no orders or no values.
    """
    agg = orders.groupBy(*by).agg(
        money_sum("revenue").alias("total_revenue"),
        F.sum("units").alias("total_units"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    return agg.select(
        *[c for c in agg.columns if c not in ("total_revenue", "total_units", "total_orders")],
        "total_revenue",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders")).alias("avg_order_value"),
        "total_units",
        "total_orders",
        F.try_divide(F.col("total_units").cast("double"), F.col("total_orders")).alias("avg_units_per_order"),
    )


def contributions(orders: DataFrame, by: str) -> DataFrame:
    """Revenue, units and orders per group with each group's share of revenue.

    ``orders`` holds :func:`per_order` rows grouped by ``(order_id, by)``. The
    share divides by the total over the grouped rows, an empty-partition window
    over one row per group value. ``by`` is a dimension attribute (category,
    size), so that window sees a handful of rows whatever the data volume; a
    scalar subquery instead would re-run part of the plan for one number.
    """
    grouped = orders.groupBy(by).agg(
        money_sum("revenue").alias("total_revenue"),
        F.sum("units").alias("total_units"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    overall = F.sum("total_revenue").over(Window.partitionBy())
    share = F.when(overall != 0, F.try_divide(F.col("total_revenue").cast("double"), overall.cast("double")))
    return grouped.select(by, "total_revenue", "total_units", "total_orders", share.alias("revenue_share"))


def rank_items(metrics: DataFrame, metric: str, ascending: bool, k: int = 1, key: str = "item_name",
               with_ties: bool = False) -> DataFrame:
    """The ``k`` best (or worst) items on one metric: ``rank, <key>, <metric>``.

    NULL metrics come after every value; equal values break on ``key``. The
    top-k runs as a distributed ``TakeOrderedAndProject``; only ``k`` rows reach
    the final ranking window. With ``with_ties`` every item whose competition
    rank is at most ``k`` is kept (planned as a window group limit).
    """
    by_metric = F.asc_nulls_last(metric) if ascending else F.desc_nulls_last(metric)
    order = [by_metric, F.asc(key)]
    if with_ties:
        ranked = metrics.select(F.rank().over(Window.orderBy(by_metric)).alias("rank"), key, metric)
        return ranked.where(F.col("rank") <= k)
    top = metrics.select(key, metric).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, metric)

