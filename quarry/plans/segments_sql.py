"""Reference SQL (DuckDB dialect) for the segment reports, used to test the Spark plans."""

from quarry.plans.sales_sql import KPI_COLUMNS, SALES_LINES

SALES_BY_CHANNEL_SQL = SALES_LINES.replace(
    "o AS (SELECT DISTINCT order_id, order_ts, store_id, customer_id FROM pizza_orders)",
    "o AS (SELECT DISTINCT order_id, order_ts, store_id, customer_id, channel FROM pizza_orders)").replace(
    "SELECT l.line_id, l.order_id, o.order_ts,", "SELECT l.line_id, l.order_id, o.order_ts, o.channel,") + \
    "SELECT channel," + KPI_COLUMNS + "FROM s GROUP BY 1"

STORE_HOUR_HEATMAP_SQL = SALES_LINES + """
SELECT store_id, isodow(order_ts)::INT AS weekday, hour(order_ts)::INT AS hour,
       count(DISTINCT order_id)::BIGINT AS total_orders, sum(quantity)::BIGINT AS total_units
FROM s GROUP BY 1, 2, 3
"""

LOYALTY_TIER_KPIS_SQL = SALES_LINES + """,
t AS (SELECT s.*, d.loyalty_tier FROM s LEFT JOIN diners d ON d.customer_id = s.customer_id)
SELECT loyalty_tier,""" + KPI_COLUMNS + "FROM t GROUP BY 1"

UNSOLD_MENU_ITEMS_SQL = SALES_LINES + """
SELECT item_id, pizza_name, category, item_size FROM pizza_menu
WHERE retired_on IS NULL AND item_id NOT IN (SELECT menu_item_id FROM s)
"""
