"""Reference SQL (DuckDB dialect) stating what the purchase and sales jobs return.

Views are named after the tables.  Dates and hours are taken in UTC explicitly.
"""

from spokes.plans.catalog_sql import DEDUPE_PRODUCTS_SQL

SETTLED_PURCHASES_SQL = """
SELECT purchase_id, product_id, customer_id, purchased_at, received_at, online_order,
       CASE lower(trim(order_status, ' ')) WHEN 'approved' THEN 'Approved'
            WHEN 'cancelled' THEN 'Cancelled' END AS order_status,
       quantity, unit_price, note
FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY received_at DESC) AS rn
      FROM purchases) WHERE rn = 1
"""

BUILD_PURCHASE_FACTS_SQL = f"""
WITH settled AS ({SETTLED_PURCHASES_SQL}), dedup AS ({DEDUPE_PRODUCTS_SQL})
SELECT s.purchase_id, timezone('UTC', s.purchased_at)::DATE AS purchase_date, s.purchased_at,
       s.customer_id, s.product_id, s.online_order, s.quantity, s.unit_price,
       d.product_id IS NOT NULL AS known_product, d.brand, d.product_line, d.product_class,
       d.product_size, d.list_price, d.standard_cost,
       (s.quantity * s.unit_price)::DECIMAL(21,2) AS amount,
       (s.quantity * d.standard_cost)::DECIMAL(21,2) AS cost_amount,
       (s.quantity * s.unit_price - s.quantity * d.standard_cost)::DECIMAL(22,2) AS margin
FROM settled s LEFT JOIN dedup d ON s.product_id = d.product_id
WHERE s.order_status = 'Approved'
"""

_FACTS = f"WITH facts AS ({BUILD_PURCHASE_FACTS_SQL})"

DUPLICATE_PURCHASE_RECORDS_SQL = """
WITH p AS (
  SELECT *, CASE lower(trim(order_status, ' ')) WHEN 'approved' THEN 'Approved'
            WHEN 'cancelled' THEN 'Cancelled' END AS s FROM purchases)
SELECT purchase_id, count(*) AS rows, count(DISTINCT received_at) AS records,
       count(DISTINCT coalesce(s, '<none>')) > 1 AS status_changed,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM p GROUP BY purchase_id HAVING count(*) > 1
"""

LATE_ARRIVALS_BY_DAY_SQL = """
WITH r AS (SELECT DISTINCT purchase_id, received_at, purchased_at FROM purchases)
SELECT timezone('UTC', purchased_at)::DATE AS purchase_date, count(*) AS records,
       count(*) FILTER (WHERE received_at - purchased_at > INTERVAL 24 HOUR) AS late_records,
       max(epoch_us(received_at) - epoch_us(purchased_at)) / 3600000000.0 AS max_delay_hours
FROM r GROUP BY ALL
"""

UNKNOWN_PRODUCT_PURCHASES_SQL = f"""
WITH settled AS ({SETTLED_PURCHASES_SQL})
SELECT product_id, count(*) AS purchases, min(purchased_at) AS first_purchased_at,
       max(purchased_at) AS last_purchased_at
FROM settled s
WHERE product_id IS NULL OR product_id = 0
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
GROUP BY product_id
"""

LOAD_PURCHASES_SQL = """
SELECT DISTINCT ON (purchase_id, received_at) *, timezone('UTC', purchased_at)::DATE AS purchase_date
FROM purchases
"""

VALIDATE_PURCHASES_SQL = """
WITH r AS (SELECT DISTINCT ON (purchase_id, received_at) * FROM purchases),
ids AS (SELECT DISTINCT product_id FROM products)
SELECT r.*, concat_ws(',',
  CASE WHEN NOT coalesce(lower(trim(order_status, ' ')) IN ('approved', 'cancelled'), false)
       THEN 'known_status' END,
  CASE WHEN NOT coalesce(quantity >= 1, false) THEN 'positive_quantity' END,
  CASE WHEN NOT coalesce(unit_price > 0, false) THEN 'priced' END,
  CASE WHEN NOT coalesce(r.product_id <> 0 AND r.product_id IN (SELECT product_id FROM ids), false)
       THEN 'known_product' END) AS violations
FROM r
"""

REVENUE_BY_BRAND_MONTH_SQL = f"""{_FACTS}
SELECT date_trunc('month', purchase_date)::DATE AS month, brand, count(*) AS purchases,
       sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(38,2) AS revenue,
       sum(margin)::DECIMAL(38,2) AS margin
FROM facts GROUP BY ALL
"""

BRAND_REVENUE_SHARE_BY_MONTH_SQL = f"""
WITH m AS ({REVENUE_BY_BRAND_MONTH_SQL})
SELECT month, brand, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0
            THEN revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY month))::DOUBLE END AS share
FROM m
"""

BRAND_REVENUE_YEAR_OVER_YEAR_SQL = f"""{_FACTS}
SELECT brand, month(purchase_date)::INTEGER AS month_of_year,
       coalesce(sum(amount) FILTER (WHERE year(purchase_date) = 2024), 0)::DECIMAL(38,2) AS revenue_2024,
       coalesce(sum(amount) FILTER (WHERE year(purchase_date) = 2025), 0)::DECIMAL(38,2) AS revenue_2025,
       CASE WHEN coalesce(sum(amount) FILTER (WHERE year(purchase_date) = 2024), 0) <> 0
            THEN coalesce(sum(amount) FILTER (WHERE year(purchase_date) = 2025), 0)::DOUBLE
                 / (sum(amount) FILTER (WHERE year(purchase_date) = 2024))::DOUBLE - 1 END AS growth
FROM facts WHERE year(purchase_date) IN (2024, 2025) GROUP BY ALL
"""

CANCELLATION_RATE_BY_BRAND_SQL = f"""
WITH settled AS ({SETTLED_PURCHASES_SQL}), dedup AS ({DEDUPE_PRODUCTS_SQL})
SELECT d.brand, count(*) AS purchases, count(*) FILTER (WHERE s.order_status = 'Cancelled') AS cancelled,
       (count(*) FILTER (WHERE s.order_status = 'Cancelled'))::DOUBLE / count(*) AS cancel_rate
FROM settled s LEFT JOIN dedup d ON s.product_id = d.product_id
WHERE s.order_status IN ('Approved', 'Cancelled') GROUP BY ALL
"""

ONLINE_SHARE_BY_MONTH_SQL = f"""{_FACTS}
SELECT date_trunc('month', purchase_date)::DATE AS month,
       count(*) FILTER (WHERE online_order) AS online,
       count(*) FILTER (WHERE NOT online_order) AS in_shop,
       count(*) FILTER (WHERE online_order IS NULL) AS unknown_channel,
       CASE WHEN sum(amount) <> 0 THEN coalesce(sum(amount) FILTER (WHERE online_order), 0)::DOUBLE
            / sum(amount)::DOUBLE END AS online_revenue_share
FROM facts GROUP BY ALL
"""

HOURLY_PURCHASE_PROFILE_SQL = f"""{_FACTS}
SELECT online_order, hour(timezone('UTC', purchased_at))::INTEGER AS hour, count(*) AS purchases,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY online_order) AS share
FROM facts GROUP BY 1, 2
"""

MARGIN_BY_LINE_CLASS_SQL = f"""{_FACTS}
SELECT product_line, product_class, sum(amount)::DECIMAL(38,2) AS revenue,
       sum(margin)::DECIMAL(38,2) AS margin,
       CASE WHEN sum(amount) <> 0 THEN sum(margin)::DOUBLE / sum(amount)::DOUBLE END AS margin_share
FROM facts WHERE known_product GROUP BY ALL
"""

TOP_PRODUCTS_PER_BRAND_SQL = f"""{_FACTS}
, u AS (SELECT brand, product_id, coalesce(sum(quantity), 0)::BIGINT AS units
        FROM facts WHERE known_product GROUP BY ALL)
SELECT brand, sales_rank, product_id, units FROM (
  SELECT *, rank() OVER (PARTITION BY brand ORDER BY units DESC)::INTEGER AS sales_rank FROM u)
WHERE sales_rank <= 5
"""

RUNNING_REVENUE_BY_DAY_SQL = f"""{_FACTS}
, d AS (SELECT purchase_date, coalesce(sum(amount), 0)::DECIMAL(38,2) AS revenue FROM facts GROUP BY ALL)
SELECT purchase_date, revenue,
       sum(revenue) OVER (PARTITION BY year(purchase_date) ORDER BY purchase_date)::DECIMAL(38,2)
         AS ytd_revenue
FROM d
"""

MOVING_AVG_DAILY_REVENUE_SQL = f"""{_FACTS}
, d AS (SELECT purchase_date, coalesce(sum(amount), 0) AS revenue FROM facts GROUP BY ALL),
cal AS (SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE
        AS purchase_date FROM d)
SELECT c.purchase_date, coalesce(d.revenue, 0)::DECIMAL(38,2) AS revenue,
       (SELECT coalesce(sum(revenue), 0) FROM d d2
        WHERE d2.purchase_date BETWEEN c.purchase_date - 6 AND c.purchase_date)::DOUBLE / 7 AS avg_7d
FROM cal c LEFT JOIN d ON c.purchase_date = d.purchase_date
"""

PRODUCTS_NEVER_SOLD_SQL = f"""{_FACTS}, dedup AS ({DEDUPE_PRODUCTS_SQL})
SELECT product_id, brand, product_line, list_price FROM dedup
WHERE product_id NOT IN (SELECT product_id FROM facts WHERE product_id IS NOT NULL)
"""

PRICE_VS_LIST_DEVIATION_SQL = f"""{_FACTS}
SELECT purchase_id, product_id, unit_price, list_price,
       (unit_price - list_price)::DOUBLE / list_price::DOUBLE AS deviation
FROM facts WHERE known_product AND unit_price IS NOT NULL AND list_price > 0
  AND abs(unit_price - list_price) > 0.2 * list_price
"""

CUSTOMER_PURCHASE_SUMMARY_SQL = f"""{_FACTS}
SELECT customer_id, count(*) AS purchases, coalesce(sum(amount), 0)::DECIMAL(38,2) AS spend,
       min(purchased_at) AS first_purchased_at, max(purchased_at) AS last_purchased_at
FROM facts WHERE customer_id IS NOT NULL GROUP BY ALL
"""

NEW_AND_RETURNING_CUSTOMERS_SQL = f"""{_FACTS}
, cm AS (SELECT DISTINCT customer_id, date_trunc('month', purchase_date)::DATE AS month
         FROM facts WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(month) AS first_month FROM cm GROUP BY ALL)
SELECT month, count(*) FILTER (WHERE month = first_month) AS new_customers,
       count(*) FILTER (WHERE month > first_month) AS returning_customers
FROM cm JOIN f USING (customer_id) GROUP BY month
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH s AS ({CUSTOMER_PURCHASE_SUMMARY_SQL})
SELECT row_number() OVER (ORDER BY spend DESC, customer_id)::INTEGER AS position, customer_id,
       spend, purchases
FROM s ORDER BY spend DESC, customer_id LIMIT 100
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH s AS ({CUSTOMER_PURCHASE_SUMMARY_SQL}),
r AS (SELECT customer_id, ('2026-01-01'::DATE - timezone('UTC', last_purchased_at)::DATE)::INTEGER
             AS recency_days, purchases, spend, count(*) OVER () AS n FROM s)
SELECT customer_id, recency_days, purchases, spend,
  ceil(5.0 * row_number() OVER (ORDER BY recency_days DESC, customer_id) / n)::INTEGER AS recency_score,
  ceil(5.0 * row_number() OVER (ORDER BY purchases, customer_id) / n)::INTEGER AS frequency_score,
  ceil(5.0 * row_number() OVER (ORDER BY spend, customer_id) / n)::INTEGER AS monetary_score
FROM r
"""

CUSTOMER_PURCHASE_GAPS_SQL = f"""{_FACTS}
, g AS (SELECT customer_id, (epoch_us(purchased_at) - epoch_us(lag(purchased_at)
          OVER (PARTITION BY customer_id ORDER BY purchased_at))) / 86400000000.0 AS gap
        FROM facts WHERE customer_id IS NOT NULL)
SELECT customer_id, count(*) AS purchases, avg(gap) AS avg_gap_days, max(gap) AS max_gap_days
FROM g GROUP BY ALL HAVING count(*) >= 2
"""

RUN_CATALOG_SQL_SQL = f"""{_FACTS}
SELECT product_line, count(*) AS purchases, sum(quantity)::BIGINT AS units,
       sum(amount)::DECIMAL(38,2) AS revenue
FROM facts WHERE brand = 'Ubrine & Sons, Ltd.'
  AND purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
GROUP BY ALL
"""

_BASKETS = f"""{_FACTS}
, b AS (SELECT DISTINCT customer_id, purchase_date, product_id FROM facts
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND product_id <> 0)
, s AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
"""

CO_PURCHASED_PRODUCT_PAIRS_SQL = f"""{_BASKETS}
, p AS (SELECT x.product_id AS a, y.product_id AS b2, count(*) AS baskets
        FROM b x JOIN b y USING (customer_id, purchase_date)
        WHERE x.product_id < y.product_id GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT a AS product_a, b2 AS product_b, baskets, baskets::DOUBLE / n AS confidence
FROM p JOIN s ON s.product_id = p.a
"""

FREQUENT_PRODUCT_SETS_SQL = f"""{_BASKETS}
SELECT [product_id] AS items, 1 AS size, n AS baskets FROM s WHERE n >= 5
UNION ALL
SELECT [x.product_id, y.product_id], 2, count(*)
FROM b x JOIN b y USING (customer_id, purchase_date)
WHERE x.product_id < y.product_id GROUP BY x.product_id, y.product_id HAVING count(*) >= 5
UNION ALL
SELECT [x.product_id, y.product_id, z.product_id], 3, count(*)
FROM b x JOIN b y USING (customer_id, purchase_date) JOIN b z USING (customer_id, purchase_date)
WHERE x.product_id < y.product_id AND y.product_id < z.product_id
GROUP BY x.product_id, y.product_id, z.product_id HAVING count(*) >= 5
"""

MONTHLY_REVENUE_RESTATEMENT_SQL = f"""
WITH r AS (SELECT DISTINCT purchase_id, received_at, quantity * unit_price AS amount,
             date_trunc('month', timezone('UTC', purchased_at))::DATE AS month,
             lower(trim(order_status, ' ')) = 'approved' AS approved FROM purchases),
months AS (SELECT DISTINCT month FROM r),
closed AS (
  SELECT m.month, count(*) AS n, coalesce(sum(amount), 0) AS revenue
  FROM months m JOIN (
    SELECT m.month AS closed_month, r.*, row_number() OVER (
      PARTITION BY m.month, purchase_id ORDER BY received_at DESC) AS rn
    FROM months m JOIN r ON timezone('UTC', r.received_at) < m.month + INTERVAL 1 MONTH) v
  ON v.closed_month = m.month AND v.month = m.month AND rn = 1 AND approved
  GROUP BY ALL),
latest AS (
  SELECT month, count(*) AS n, coalesce(sum(amount), 0) AS revenue
  FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY received_at DESC) AS rn FROM r)
  WHERE rn = 1 AND approved GROUP BY month)
SELECT month, coalesce(c.n, 0) AS closed_purchases, coalesce(c.revenue, 0) AS closed_revenue,
       coalesce(l.n, 0) AS current_purchases, coalesce(l.revenue, 0) AS current_revenue,
       coalesce(l.revenue, 0) - coalesce(c.revenue, 0) AS restated_revenue
FROM closed c FULL JOIN latest l USING (month)
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""{_FACTS},
active AS (SELECT DISTINCT customer_id, date_trunc('month', purchase_date)::DATE AS month
           FROM facts WHERE customer_id IS NOT NULL),
cohort AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
size AS (SELECT cohort_month, count(*) AS customers FROM cohort GROUP BY cohort_month),
again AS (SELECT cohort_month, month, count(*) AS n FROM active JOIN cohort USING (customer_id) GROUP BY ALL)
SELECT s.cohort_month, m.month, customers, coalesce(n, 0) AS retained_customers,
       coalesce(n, 0) / customers AS retention
FROM size s JOIN (SELECT DISTINCT month FROM active) m ON m.month > s.cohort_month
LEFT JOIN again a ON a.cohort_month = s.cohort_month AND a.month = m.month
"""

BRAND_SWITCHING_SQL = f"""{_FACTS},
moves AS (SELECT customer_id, brand AS from_brand,
                 lead(brand) OVER (PARTITION BY customer_id ORDER BY purchased_at, purchase_id) AS to_brand
          FROM facts WHERE customer_id IS NOT NULL AND brand IS NOT NULL)
SELECT from_brand, to_brand, count(*) AS moves, count(DISTINCT customer_id) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_brand) AS share
FROM moves WHERE to_brand IS NOT NULL GROUP BY from_brand, to_brand
"""
