"""Reference SQL (DuckDB dialect) for the sales reports, used to test the Spark plans.

Each constant states what one report returns over tables registered as views
under their own names. ``SALES_LINES`` is the shared definition of a sales line.
"""

SALES_LINES = """
WITH l AS (SELECT DISTINCT * FROM pizza_order_lines),
o AS (SELECT DISTINCT order_id, order_ts, store_id, customer_id FROM pizza_orders),
m AS (SELECT item_id AS menu_item_id, lower(trim(item_id)) AS k, pizza_name, category, item_size, ingredients
      FROM pizza_menu),
s AS (SELECT l.line_id, l.order_id, o.order_ts, o.store_id, o.customer_id, m.menu_item_id,
             m.pizza_name AS item_name, m.category, m.item_size, m.ingredients, l.quantity, l.total_price
      FROM l JOIN o ON l.order_id = o.order_id JOIN m ON lower(trim(l.item_id)) = m.k)
"""

KPI_COLUMNS = """
    sum(total_price)::DECIMAL(28,2) AS total_revenue,
    sum(total_price)::DOUBLE / NULLIF(count(DISTINCT order_id), 0) AS avg_order_value,
    sum(quantity)::BIGINT AS total_units,
    count(DISTINCT order_id)::BIGINT AS total_orders,
    sum(quantity)::DOUBLE / NULLIF(count(DISTINCT order_id), 0) AS avg_units_per_order
"""

SALES_EXTRACT_SQL = SALES_LINES + """
SELECT line_id, order_id, order_ts, item_name, category, item_size, quantity, total_price FROM s
"""

REPORTING_PERIOD_SQL = SALES_LINES + """
SELECT line_id, order_id, order_ts, item_name, category, item_size, quantity, total_price FROM s
WHERE order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2025-01-01'
"""

KPI_SUMMARY_SQL = SALES_LINES + "SELECT" + KPI_COLUMNS + "FROM s"
TOTAL_REVENUE_SQL = SALES_LINES + "SELECT sum(total_price)::DECIMAL(28,2) AS total_revenue FROM s"
AVG_ORDER_VALUE_SQL = SALES_LINES + \
    "SELECT sum(total_price)::DOUBLE / NULLIF(count(DISTINCT order_id), 0) AS avg_order_value FROM s"
TOTAL_UNITS_SQL = SALES_LINES + "SELECT sum(quantity)::BIGINT AS total_units FROM s"
TOTAL_ORDERS_SQL = SALES_LINES + "SELECT count(DISTINCT order_id)::BIGINT AS total_orders FROM s"
AVG_UNITS_PER_ORDER_SQL = SALES_LINES + \
    "SELECT sum(quantity)::DOUBLE / NULLIF(count(DISTINCT order_id), 0) AS avg_units_per_order FROM s"

KPI_BY_MONTH_SQL = SALES_LINES + "SELECT date_trunc('month', order_ts)::DATE AS month," + KPI_COLUMNS + \
    "FROM s GROUP BY 1"
KPI_BY_DAY_SQL = SALES_LINES + "SELECT order_ts::DATE AS order_date," + KPI_COLUMNS + "FROM s GROUP BY 1"
KPI_BY_STORE_SQL = SALES_LINES + "SELECT store_id," + KPI_COLUMNS + "FROM s GROUP BY 1"

ORDERS_BY_WEEKDAY_SQL = SALES_LINES + """
SELECT isodow(order_ts)::INT AS weekday, dayname(order_ts) AS day_name,
       count(DISTINCT order_id)::BIGINT AS total_orders
FROM s GROUP BY 1, 2
"""

ORDERS_BY_WEEKDAY_DAYPART_SQL = SALES_LINES + """
SELECT isodow(order_ts)::INT AS weekday,
       CASE WHEN hour(order_ts) BETWEEN 5 AND 11 THEN 'morning'
            WHEN hour(order_ts) BETWEEN 12 AND 16 THEN 'afternoon'
            WHEN hour(order_ts) BETWEEN 17 AND 21 THEN 'evening'
            WHEN order_ts IS NOT NULL THEN 'night' END AS daypart,
       count(DISTINCT order_id)::BIGINT AS total_orders
FROM s GROUP BY 1, 2
"""

ORDERS_BY_MONTH_SQL = SALES_LINES + """
SELECT month(order_ts)::INT AS month, monthname(order_ts) AS month_name,
       count(DISTINCT order_id)::BIGINT AS total_orders
FROM s GROUP BY 1, 2
"""

ORDERS_BY_HOUR_SQL = SALES_LINES + """
SELECT hour(order_ts)::INT AS hour, count(DISTINCT order_id)::BIGINT AS total_orders FROM s GROUP BY 1
"""


def _share_sql(key: str) -> str:
    return SALES_LINES + f""",
g AS (SELECT {key}, sum(total_price) AS rev, sum(quantity) AS units, count(DISTINCT order_id) AS orders
      FROM s GROUP BY {key})
SELECT {key}, rev::DECIMAL(28,2) AS total_revenue, units::BIGINT AS total_units, orders::BIGINT AS total_orders,
       CASE WHEN sum(rev) OVER () <> 0 THEN rev::DOUBLE / (sum(rev) OVER ())::DOUBLE END AS revenue_share
FROM g
"""


SALES_BY_CATEGORY_SQL = _share_sql("category")
SALES_BY_SIZE_SQL = _share_sql("item_size")

SALES_ROLLUP_CATEGORY_SIZE_SQL = SALES_LINES + """
SELECT 'category_size' AS level, category, item_size, sum(total_price)::DECIMAL(28,2) AS total_revenue,
       sum(quantity)::BIGINT AS total_units, count(DISTINCT order_id)::BIGINT AS total_orders
FROM s GROUP BY category, item_size
UNION ALL
SELECT 'category', category, NULL, sum(total_price)::DECIMAL(28,2), sum(quantity)::BIGINT,
       count(DISTINCT order_id)::BIGINT
FROM s GROUP BY category
UNION ALL
SELECT 'total', NULL, NULL, sum(total_price)::DECIMAL(28,2), sum(quantity)::BIGINT, count(DISTINCT order_id)::BIGINT
FROM s
"""

PIZZAS = SALES_LINES + """,
p AS (SELECT item_name AS pizza_name, sum(total_price)::DECIMAL(28,2) AS total_revenue,
             sum(quantity)::BIGINT AS total_units, count(DISTINCT order_id)::BIGINT AS total_orders
      FROM s GROUP BY 1)
"""


def _rank_sql(metric: str, ascending: bool) -> str:
    direction = "ASC" if ascending else "DESC"
    return PIZZAS + f"""
SELECT 1::INT AS rank, pizza_name, {metric} FROM p ORDER BY {metric} {direction} NULLS LAST, pizza_name LIMIT 1
"""


TOP_ITEMS_BY_REVENUE_SQL = _rank_sql("total_revenue", False)
BOTTOM_ITEMS_BY_REVENUE_SQL = _rank_sql("total_revenue", True)
TOP_ITEMS_BY_QUANTITY_SQL = _rank_sql("total_units", False)
BOTTOM_ITEMS_BY_QUANTITY_SQL = _rank_sql("total_units", True)
TOP_ITEMS_BY_ORDERS_SQL = _rank_sql("total_orders", False)
BOTTOM_ITEMS_BY_ORDERS_SQL = _rank_sql("total_orders", True)

ITEM_SCORECARD_SQL = PIZZAS + """
SELECT pizza_name, total_revenue, total_units, total_orders,
       rank() OVER (ORDER BY total_revenue DESC NULLS LAST)::INT AS revenue_rank,
       rank() OVER (ORDER BY total_units DESC NULLS LAST)::INT AS units_rank,
       rank() OVER (ORDER BY total_orders DESC NULLS LAST)::INT AS orders_rank
FROM p
"""

CATEGORY_TOP_ITEMS_SQL = SALES_LINES + """,
c AS (SELECT category, item_name AS pizza_name, sum(total_price)::DECIMAL(28,2) AS total_revenue
      FROM s GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category
                                   ORDER BY total_revenue DESC NULLS LAST, pizza_name) AS rank FROM c)
SELECT category, rank::INT AS rank, pizza_name, total_revenue FROM r WHERE rank <= 3
"""

SIZE_MIX_BY_PIZZA_SQL = SALES_LINES + """,
u AS (SELECT item_name AS pizza_name, item_size, sum(quantity) AS units FROM s GROUP BY 1, 2)
SELECT pizza_name, item_size, units::BIGINT AS units,
       CASE WHEN sum(units) OVER (PARTITION BY pizza_name) <> 0
            THEN units::DOUBLE / (sum(units) OVER (PARTITION BY pizza_name))::DOUBLE END AS unit_share
FROM u
"""

INGREDIENT_DEMAND_SQL = SALES_LINES + """,
x AS (SELECT order_ts, quantity, unnest(list_distinct(ingredients)) AS ingredient FROM s WHERE order_ts IS NOT NULL)
SELECT ingredient, date_trunc('month', order_ts)::DATE AS month, sum(quantity)::BIGINT AS units,
       count(*)::BIGINT AS n_lines
FROM x GROUP BY 1, 2
"""

MONTH_OVER_MONTH_REVENUE_SQL = SALES_LINES + """,
mth AS (SELECT date_trunc('month', order_ts)::DATE AS month, sum(total_price)::DECIMAL(28,2) AS revenue
        FROM s WHERE order_ts IS NOT NULL GROUP BY 1)
SELECT a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue)::DOUBLE / b.revenue::DOUBLE * 100 END AS change_pct
FROM mth a LEFT JOIN mth b ON b.month = (a.month - INTERVAL 1 MONTH)::DATE
"""

DAILY_REVENUE_ROLLING_SQL = SALES_LINES + """,
d AS (SELECT order_ts::DATE AS order_date, sum(total_price) AS revenue FROM s WHERE order_ts IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM d)
SELECT cal.order_date, coalesce(d.revenue, 0)::DECIMAL(28,2) AS revenue,
       coalesce((SELECT sum(d2.revenue) FROM d d2
                 WHERE d2.order_date BETWEEN cal.order_date - 6 AND cal.order_date), 0)::DECIMAL(28,2) AS revenue_7d
FROM cal LEFT JOIN d ON cal.order_date = d.order_date
"""

PERIOD_COVERAGE_SQL = SALES_LINES + """,
days AS (SELECT DISTINCT order_ts::DATE AS d FROM s
         WHERE order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2025-01-01'),
months AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month_start),
obs AS (SELECT date_trunc('month', d)::DATE AS month_start, count(*) AS n FROM days GROUP BY 1)
SELECT m.month_start, ((m.month_start + INTERVAL 1 MONTH)::DATE - m.month_start)::INT AS expected_days,
       coalesce(obs.n, 0)::INT AS observed_days,
       (((m.month_start + INTERVAL 1 MONTH)::DATE - m.month_start) - coalesce(obs.n, 0))::INT AS missing_days
FROM months m LEFT JOIN obs ON m.month_start = obs.month_start
"""

LINE_REASONS = """
WITH l AS (SELECT DISTINCT * FROM pizza_order_lines),
c AS (SELECT l.*, CASE
        WHEN NOT EXISTS (SELECT 1 FROM pizza_orders o WHERE o.order_id = l.order_id) THEN 'no_order'
        WHEN NOT EXISTS (SELECT 1 FROM pizza_menu m WHERE lower(trim(m.item_id)) = lower(trim(l.item_id)))
             THEN 'unknown_item'
        WHEN l.quantity IS NULL OR l.quantity <= 0 THEN 'bad_quantity'
        WHEN l.total_price IS NULL THEN 'no_price' END AS reason
      FROM l)
"""

ORDER_LINE_VALIDATION_SQL = LINE_REASONS + """
SELECT reason, count(*)::BIGINT AS n_lines, sum(total_price)::DECIMAL(28,2) AS revenue_at_risk
FROM c WHERE reason IS NOT NULL GROUP BY reason
"""

ORPHAN_ORDER_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM pizza_order_lines)
SELECT order_id, count(*)::BIGINT AS n_lines, sum(quantity)::BIGINT AS total_units,
       sum(total_price)::DECIMAL(28,2) AS line_revenue, min(added_at) AS first_added_at
FROM l WHERE NOT EXISTS (SELECT 1 FROM pizza_orders o WHERE o.order_id = l.order_id)
GROUP BY order_id
"""

SALES_CLEAN_EXTRACT_SQL = SALES_LINES + """
SELECT line_id, order_id, order_ts, menu_item_id AS item_id, item_name, category, item_size, quantity, total_price
FROM s WHERE quantity > 0 AND total_price IS NOT NULL
"""

SALES_REPORT_FINDINGS_SQL = SALES_LINES + """,
p AS (SELECT * FROM s WHERE order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2025-01-01'),
k AS (SELECT sum(total_price) AS rev, sum(quantity) AS units, count(DISTINCT order_id) AS orders FROM p),
pz AS (SELECT item_name AS n, sum(total_price) AS rev, sum(quantity) AS units,
              count(DISTINCT order_id) AS orders FROM p GROUP BY 1)
SELECT 'total_revenue' AS finding, NULL::VARCHAR AS value_text, rev::DOUBLE AS value_number FROM k
UNION ALL SELECT 'avg_order_value', NULL, rev::DOUBLE / NULLIF(orders, 0) FROM k
UNION ALL SELECT 'total_units', NULL, units::DOUBLE FROM k
UNION ALL SELECT 'total_orders', NULL, orders::DOUBLE FROM k
UNION ALL SELECT 'avg_units_per_order', NULL, units::DOUBLE / NULLIF(orders, 0) FROM k
UNION ALL (SELECT 'top_pizza_by_revenue', n, rev::DOUBLE FROM pz ORDER BY rev DESC NULLS LAST, n LIMIT 1)
UNION ALL (SELECT 'bottom_pizza_by_revenue', n, rev::DOUBLE FROM pz ORDER BY rev ASC NULLS LAST, n LIMIT 1)
UNION ALL (SELECT 'top_pizza_by_units', n, units::DOUBLE FROM pz ORDER BY units DESC NULLS LAST, n LIMIT 1)
UNION ALL (SELECT 'bottom_pizza_by_units', n, units::DOUBLE FROM pz ORDER BY units ASC NULLS LAST, n LIMIT 1)
UNION ALL (SELECT 'top_pizza_by_orders', n, orders::DOUBLE FROM pz ORDER BY orders DESC NULLS LAST, n LIMIT 1)
UNION ALL (SELECT 'bottom_pizza_by_orders', n, orders::DOUBLE FROM pz ORDER BY orders ASC NULLS LAST, n LIMIT 1)
UNION ALL (SELECT 'peak_weekday', dayname(order_ts), count(DISTINCT order_id)::DOUBLE FROM p
           GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 1)
UNION ALL (SELECT 'peak_month', monthname(order_ts), count(DISTINCT order_id)::DOUBLE FROM p
           GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 1)
UNION ALL (SELECT 'top_category', category, sum(total_price)::DOUBLE FROM p
           GROUP BY 2 ORDER BY sum(total_price) DESC NULLS LAST, 2 LIMIT 1)
UNION ALL (SELECT 'top_size', item_size, sum(total_price)::DOUBLE FROM p
           GROUP BY 2 ORDER BY sum(total_price) DESC NULLS LAST, 2 LIMIT 1)
"""
