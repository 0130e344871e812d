"""Order-line sales records and the sales KPI reports.

A *sales line* is an order line, once per ``line_id``, whose order has a header
(one per ``order_id``) and whose ``item_id`` - trimmed, case ignored - is on the
menu. Lines without a header or with an unknown item drop out.

Plan shape, chosen so that no key - a hot order, a hot item, or one line re-sent
a million times - concentrates raw rows in one task:

1. lines join the menu's ids on the normalised item id. The menu is a fixed
   dimension table; the planner broadcasts it while it is under
   ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
2. re-sent copies are dropped as whole-row duplicates (hashed on all columns,
   so the key is balanced; copies collapse in map-side partial aggregation
   before the shuffle).
3. lines are reduced to one row per order, or per (order, item) where a report
   needs items, with revenue, units and line count. Map-side partial aggregation means a hot order or item only ever
   shuffles one small row per task.
4. those narrow rows join the de-duplicated headers on ``order_id``, and menu
   attributes (name, category, size, ingredients) are attached afterwards by a
   dimension join, so strings never travel through the big shuffles.

Every report aggregates these rows further; order counts are counts
of per-order rows, so no distinct aggregate is planned. Line-grain outputs
(the extract itself) join de-duplicated lines to headers, where adaptive
execution splits a skewed order's partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import day_name, daypart, iso_weekday, month_name, month_start
from quarry.operators.kpi import contributions, kpis, money_sum, per_order, rank_items
from quarry.sources.tables import read_table

HEADER_COLUMNS = ("order_id", "order_ts", "store_id", "customer_id", "channel")
HEADER_ATTRIBUTES = HEADER_COLUMNS[1:]
ITEM_COLUMNS = ("menu_item_id", "item_name", "category", "item_size", "ingredients")


def item_key(col: str | Column) -> Column:
    """Item ids compare trimmed and ignoring case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def sales_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``pizza_order_lines``, ``pizza_orders`` and ``pizza_menu`` of a data folder."""
    return (read_table(spark, folder, "pizza_order_lines"), read_table(spark, folder, "pizza_orders"),
            read_table(spark, folder, "pizza_menu"))


def order_headers(orders: DataFrame, columns: Sequence[str] = HEADER_ATTRIBUTES) -> DataFrame:
    """Order headers with ``columns``, one per ``order_id``.

    Re-sent copies are identical rows, so distinct rows of ``order_id`` and the
    needed columns are distinct orders. Only those columns are read, and
    filters on them (a reporting period on ``order_ts``) reach the scan because
    they are grouping keys of the de-duplication.
    """
    return orders.select("order_id", *columns).dropDuplicates()


def menu_items(menu: DataFrame) -> DataFrame:
    """Menu attributes keyed by the menu's own item id."""
    return menu.select(F.col("item_id").alias("menu_item_id"), F.col("pizza_name").alias("item_name"),
                       "category", "item_size", "ingredients")


def known_item_lines(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Lines whose item is on the menu, with the menu's item id as ``menu_item_id``."""
    m = menu.select(F.col("item_id").alias("menu_item_id"), item_key("item_id").alias("_item_key"))
    return lines.join(m, item_key(lines["item_id"]) == m["_item_key"], "inner").drop("_item_key")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each line once.

    Re-sent copies of a line are identical rows, so distinct whole rows are
    distinct ``line_id``s. Grouping on all columns keeps the de-duplication a
    key-only hash aggregate (keeping "first" values of string columns would
    force a sort-based one), and copies collapse map-side before the shuffle.
    """
    return lines.dropDuplicates()


def sales_lines(lines: DataFrame, orders: DataFrame, menu: DataFrame,
                header: Sequence[str] = HEADER_ATTRIBUTES) -> DataFrame:
    """Sales lines at line grain with ``header`` columns and menu attributes."""
    needed = lines.select("line_id", "order_id", "item_id", "quantity", "total_price")
    deduped = distinct_lines(known_item_lines(needed, menu))
    return deduped.join(order_headers(orders, header), "order_id", "inner").join(menu_items(menu), "menu_item_id")


def known_item_sums(lines: DataFrame, menu: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``revenue``, ``units`` and ``n_lines`` of the distinct lines with a known item, per order and ``by``.

    Partial sums leave every task, so a hot order or item never gathers its lines in one place.
    """
    known = known_item_lines(lines, menu).select("line_id", "order_id", "menu_item_id", "quantity", "total_price")
    return per_order(distinct_lines(known), by)


def order_items(lines: DataFrame, orders: DataFrame, menu: DataFrame, attributes: bool = True,
                header: Sequence[str] = HEADER_ATTRIBUTES) -> DataFrame:
    """One row per order and menu item: ``revenue``, ``units``, ``n_lines`` and header columns.

    With ``attributes`` the menu's name, category, size and ingredients are
    attached (a dimension join after the aggregation). Sums over no non-NULL
    values are NULL, as in SQL.
    """
    items = known_item_sums(lines, menu, ["menu_item_id"]).join(order_headers(orders, header), "order_id", "inner")
    return items.join(menu_items(menu), "menu_item_id") if attributes else items


def regroup(rows: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Sum ``revenue``, ``units`` and ``n_lines`` of pre-aggregated rows per ``keys``."""
    return rows.groupBy(*keys).agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"),
                                   F.sum("n_lines").alias("n_lines"))


def order_totals(lines: DataFrame, orders: DataFrame, menu: DataFrame, by: Sequence[str] = (),
                 header: Sequence[str] = ("order_ts", "store_id", "customer_id")) -> DataFrame:
    """One row per order (and item-level group ``by``) with revenue, units, lines and ``header`` columns.

    Only the header columns a report names are read, and filters on them reach
    the header scan. Without ``by`` the lines are reduced straight to orders, whose
    rows then meet their one header. With it, the (order, item) rows arrive
    partitioned by ``order_id`` after the header join, so grouping them adds no
    shuffle of its own.
    """
    if not by:
        return known_item_sums(lines, menu).join(order_headers(orders, header), "order_id", "inner")
    attributes = any(c in ITEM_COLUMNS[1:] for c in by)
    items = order_items(lines, orders, menu, attributes=attributes, header=header)
    return regroup(items, ["order_id", *header, *by])


def order_items_of(spark: SparkSession, folder: str, header: Sequence[str] = ()) -> DataFrame:
    return order_items(*sales_tables(spark, folder), header=header)


def sales_lines_of(spark: SparkSession, folder: str, header: Sequence[str] = HEADER_ATTRIBUTES) -> DataFrame:
    return sales_lines(*sales_tables(spark, folder), header=header)


def order_totals_of(spark: SparkSession, folder: str, by: Sequence[str] = (),
                    header: Sequence[str] = ("order_ts", "store_id", "customer_id")) -> DataFrame:
    return order_totals(*sales_tables(spark, folder), by=by, header=header)


# ---------------------------------------------------------------- extraction

SALES_EXTRACT_COLUMNS = ("line_id", "order_id", "order_ts", "item_name", "category", "item_size", "quantity",
                         "total_price")


def sales_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales records: one row per sales line."""
    return sales_lines_of(spark, folder, header=("order_ts",)).select(*SALES_EXTRACT_COLUMNS)


def in_period(ts: str | Column, start: str, months: int = 12) -> Column:
    """``ts`` in ``[start, start + months)``; NULL is outside."""
    c = F.col(ts) if isinstance(ts, str) else ts
    lo = F.to_timestamp_ntz(F.lit(start))
    hi = F.to_timestamp_ntz(F.add_months(F.lit(start).cast("date"), months).cast("string"))
    return c.isNotNull() & (c >= lo) & (c < hi)


def reporting_period(sales: DataFrame, ts: str = "order_ts", start: str = "2024-01-01", months: int = 12) -> DataFrame:
    """Sales whose ``ts`` lies in the ``months``-month period starting at ``start``."""
    return sales.where(in_period(ts, start, months))


def reporting_period_2024(spark: SparkSession, folder: str) -> DataFrame:
    """Sales records of the reporting year 2024."""
    return reporting_period(sales_extract(spark, folder))


# ---------------------------------------------------------------- KPIs

def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All five KPIs over every sales line, whatever its order time."""
    return kpis(order_totals_of(spark, folder, header=()))


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_summary(spark, folder).select("total_revenue")


def avg_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_summary(spark, folder).select("avg_order_value")


def total_units(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_summary(spark, folder).select("total_units")


def total_orders(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_summary(spark, folder).select("total_orders")


def avg_units_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_summary(spark, folder).select("avg_units_per_order")


def kpi_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The five KPIs per calendar month of ``order_ts`` (NULL times form one row)."""
    return kpis(order_totals_of(spark, folder, header=("order_ts",)).withColumn("month", month_start("order_ts")),
                ["month"])


def kpi_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The five KPIs per calendar date of ``order_ts`` (NULL times form one row)."""
    return kpis(order_totals_of(spark, folder, header=("order_ts",)).withColumn("order_date", F.to_date("order_ts")),
                ["order_date"])


def kpi_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """The five KPIs per store of the order."""
    return kpis(order_totals_of(spark, folder, header=("store_id",)), ["store_id"])


# ---------------------------------------------------------------- orders over time

def _orders_by(spark: SparkSession, folder: str, cols: Sequence[Column]) -> DataFrame:
    totals = order_totals_of(spark, folder, header=("order_ts",))
    return totals.groupBy(*cols).agg(F.count(F.lit(1)).alias("total_orders"))


def orders_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per ISO weekday, years pooled."""
    return _orders_by(spark, folder, [iso_weekday("order_ts").alias("weekday"), day_name("order_ts").alias("day_name")])


def orders_by_weekday_daypart(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per ISO weekday and part of the day."""
    return _orders_by(spark, folder, [iso_weekday("order_ts").alias("weekday"), daypart("order_ts").alias("daypart")])


def orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per month of the year, years pooled."""
    return _orders_by(spark, folder, [F.month("order_ts").cast("int").alias("month"),
                                      month_name("order_ts").alias("month_name")])


def orders_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per hour of the day."""
    return _orders_by(spark, folder, [F.hour("order_ts").cast("int").alias("hour")])


# ---------------------------------------------------------------- contributions

def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units, orders and revenue share per menu category."""
    return contributions(order_totals_of(spark, folder, ["category"], header=()), "category")


def sales_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units, orders and revenue share per item size."""
    return contributions(order_totals_of(spark, folder, ["item_size"], header=()), "item_size")


def sales_rollup_category_size(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and orders per category and size, with category subtotals and a grand total.

    Each (order, item) row is expanded to its three levels before the per-order
    reduction, so the order counts of every level stay distinct, the expansion
    reuses the ``order_id`` partitioning and the lines are read once. An empty
    grand-total row is merged into the (few dozen) result rows, so the total is
    present even when there are no sales lines.
    """
    items = order_items_of(spark, folder)
    null = F.lit(None).cast("string")
    levels = F.array(
        F.struct(F.lit("category_size").alias("level"), F.col("category").alias("c"), F.col("item_size").alias("s")),
        F.struct(F.lit("category").alias("level"), F.col("category").alias("c"), null.alias("s")),
        F.struct(F.lit("total").alias("level"), null.alias("c"), null.alias("s")),
    )
    expanded = items.select("order_id", "revenue", "units", "n_lines", F.inline(levels))
    rows = (regroup(expanded, ["order_id", "level", "c", "s"]).groupBy("level", "c", "s")
            .agg(money_sum("revenue").alias("total_revenue"), F.sum("units").alias("total_units"),
                 F.count(F.lit(1)).alias("total_orders")))
    types = {f.name: f.dataType for f in rows.schema.fields}
    empty_total = spark.range(1).select(
        F.lit("total").alias("level"), null.alias("c"), null.alias("s"),
        F.lit(None).cast(types["total_revenue"]).alias("total_revenue"),
        F.lit(None).cast(types["total_units"]).alias("total_units"),
        F.lit(0).cast(types["total_orders"]).alias("total_orders"))
    merged = (rows.unionByName(empty_total).groupBy("level", "c", "s")
              .agg(F.max("total_revenue").alias("total_revenue"), F.max("total_units").alias("total_units"),
                   F.max("total_orders").alias("total_orders")))
    return merged.select("level", F.col("c").alias("category"), F.col("s").alias("item_size"),
                         "total_revenue", "total_units", "total_orders")


# ---------------------------------------------------------------- item rankings

def pizza_metrics(items: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per pizza name (all sizes pooled) from (order, item) rows."""
    per_order_pizza = regroup(items, ["order_id", "item_name"])
    return per_order_pizza.groupBy(F.col("item_name").alias("pizza_name")).agg(
        money_sum("revenue").alias("total_revenue"), F.sum("units").alias("total_units"),
        F.count(F.lit(1)).alias("total_orders"))


def _pizza_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return pizza_metrics(order_items_of(spark, folder))


def _ranked(spark, folder, metric, ascending):
    return rank_items(_pizza_metrics(spark, folder), metric, ascending, k=1, key="pizza_name")


def top_items_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The pizza (all sizes pooled) with the most revenue."""
    return _ranked(spark, folder, "total_revenue", False)


def bottom_items_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The pizza with the least revenue among pizzas with sales lines."""
    return _ranked(spark, folder, "total_revenue", True)


def top_items_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """The pizza with the most units sold."""
    return _ranked(spark, folder, "total_units", False)


def bottom_items_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """The pizza with the fewest units sold among pizzas with sales lines."""
    return _ranked(spark, folder, "total_units", True)


def top_items_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The pizza found in the most orders."""
    return _ranked(spark, folder, "total_orders", False)


def bottom_items_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The pizza found in the fewest orders among pizzas with sales lines."""
    return _ranked(spark, folder, "total_orders", True)
