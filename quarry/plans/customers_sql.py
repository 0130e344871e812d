"""Reference SQL (DuckDB dialect) for the customer and review reports, used to test the Spark plans."""

CHURN_FEATURES_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_ts FROM pizza_orders
           WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL),
l AS (SELECT DISTINCT line_id, order_id, total_price FROM pizza_order_lines),
os AS (SELECT o.*, (SELECT sum(l.total_price) FROM l WHERE l.order_id = o.order_id) AS spend FROM o)
SELECT customer_id,
       count(*) FILTER (WHERE order_ts < TIMESTAMP '2024-10-01')::BIGINT AS n_orders,
       (epoch_us(TIMESTAMP '2024-10-01') - epoch_us(max(order_ts) FILTER (WHERE order_ts < TIMESTAMP '2024-10-01')))
           ::DOUBLE / 86400000000 AS recency_days,
       coalesce(sum(spend) FILTER (WHERE order_ts < TIMESTAMP '2024-10-01'), 0)::DECIMAL(28,2) AS spend,
       (CASE WHEN count(*) FILTER (WHERE order_ts >= TIMESTAMP '2024-10-01') > 0 THEN 0 ELSE 1 END)::INT AS churned
FROM os GROUP BY customer_id
HAVING count(*) FILTER (WHERE order_ts < TIMESTAMP '2024-10-01') > 0
"""

DUPLICATE_DINER_ACCOUNTS_SQL = """
WITH k AS (SELECT customer_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key FROM diners
           WHERE email IS NOT NULL),
g AS (SELECT email_key, min(customer_id) AS primary_id, count(DISTINCT customer_id) AS n FROM k GROUP BY 1
      HAVING count(DISTINCT customer_id) > 1)
SELECT k.customer_id, k.email_key, g.primary_id, g.n::BIGINT AS n_accounts FROM k JOIN g USING (email_key)
"""

REVIEW_SCORES = """
WITH w AS (SELECT review_id, unnest(regexp_extract_all(lower(nfc_normalize(review_text)), '\\p{L}+')) AS token
           FROM pizza_reviews),
sc AS (SELECT w.review_id, sum(x.score) AS score, count(x.score) AS n FROM w JOIN sentiment_lexicon x USING (token)
       GROUP BY 1),
rs AS (SELECT r.review_id, coalesce(sc.score, 0)::INT AS score, coalesce(sc.n, 0)::INT AS n_matched,
              CASE WHEN coalesce(sc.score, 0) > 0 THEN 'positive' WHEN coalesce(sc.score, 0) < 0 THEN 'negative'
                   ELSE 'neutral' END AS sentiment
       FROM pizza_reviews r LEFT JOIN sc ON r.review_id = sc.review_id)
"""

REVIEW_SENTIMENT_SQL = REVIEW_SCORES + "SELECT * FROM rs"

REVIEW_SENTIMENT_REPORT_SQL = REVIEW_SCORES + """
SELECT m.pizza_name, count(*)::BIGINT AS n_reviews,
       count(*) FILTER (WHERE rs.sentiment = 'positive')::BIGINT AS n_positive,
       count(*) FILTER (WHERE rs.sentiment = 'neutral')::BIGINT AS n_neutral,
       count(*) FILTER (WHERE rs.sentiment = 'negative')::BIGINT AS n_negative,
       avg(rs.score)::DOUBLE AS mean_score, avg(r.rating)::DOUBLE AS mean_rating
FROM pizza_reviews r JOIN rs ON rs.review_id = r.review_id
LEFT JOIN pizza_menu m ON lower(trim(m.item_id)) = lower(trim(r.item_id))
GROUP BY 1
"""
