"""DuckDB SQL stating what some jobs return, over the raw tables registered as views
under their own names. Tests compare the Spark jobs with these statements.

Money is summed in integer cents and means are rounded half away from zero with
integer arithmetic, so the SQL agrees exactly with the decimal arithmetic of the jobs.
"""

from __future__ import annotations


def _cents(expr: str) -> str:
    return f"CAST(ROUND(({expr}) * 100) AS HUGEINT)"


def _round_ratio(num: str, den: str, scale: int) -> str:
    """num / den rounded half away from zero to ``scale`` places, as a double
    (``den`` > 0; NULL when ``den`` is 0 or NULL)."""
    m = 10 ** scale
    n = f"(({num}) * {m})"
    d = f"NULLIF(({den}), 0)"
    return (
        f"(SIGN({n}) * ((2 * ABS({n}) + {d}) // (2 * {d})) / {float(m)})"
    )


MONTHLY_REVENUE_SQL = f"""
WITH orders AS (
    SELECT order_id, customer_id, order_status,
           order_purchase_timestamp AS purchased,
           order_delivered_customer_date AS delivered,
           order_estimated_delivery_date AS estimate
    FROM raw_orders WHERE order_id IS NOT NULL
), customers AS (
    SELECT customer_id, customer_unique_id FROM raw_customers WHERE customer_id IS NOT NULL
), scores AS (
    SELECT order_id,
           {_round_ratio('SUM(review_score)', 'COUNT(review_score)', 2)} AS score
    FROM raw_order_reviews
    WHERE review_id IS NOT NULL AND order_id IS NOT NULL
    GROUP BY order_id
), revenue AS (
    SELECT order_id, SUM({_cents('price')}) AS rev_cents
    FROM raw_order_items WHERE order_id IS NOT NULL GROUP BY order_id
), enriched AS (
    SELECT o.order_id, c.customer_unique_id, o.purchased,
           CAST(date_trunc('month', o.purchased) AS DATE) AS order_month,
           date_diff('day', CAST(o.purchased AS DATE), CAST(o.delivered AS DATE)) AS days,
           s.score,
           CASE WHEN o.delivered IS NULL OR o.estimate IS NULL THEN NULL
                ELSE o.delivered <= o.estimate END AS on_time
    FROM orders o
    LEFT JOIN customers c ON o.customer_id = c.customer_id
    LEFT JOIN scores s ON o.order_id = s.order_id
)
SELECT e.order_month,
       COUNT(DISTINCT e.order_id) AS total_orders,
       COUNT(DISTINCT e.customer_unique_id) AS unique_customers,
       COALESCE(SUM(r.rev_cents), 0) / 100.0 AS total_revenue,
       {_round_ratio('SUM(r.rev_cents)', '100 * COUNT(r.rev_cents)', 2)} AS avg_order_value,
       {_round_ratio('SUM(e.days)', 'COUNT(e.days)', 1)} AS avg_delivery_days,
       {_round_ratio(_cents('SUM(e.score)'), '100 * COUNT(e.score)', 2)} AS avg_review_score,
       {_round_ratio('100 * COUNT(*) FILTER (WHERE e.on_time)', 'COUNT(e.on_time)', 2)}
           AS on_time_pct
FROM enriched e
LEFT JOIN revenue r ON e.order_id = r.order_id
WHERE e.purchased IS NOT NULL
GROUP BY e.order_month
HAVING COALESCE(SUM(r.rev_cents), 0) > 0
ORDER BY e.order_month
"""


_STAGED = """
stg_orders AS (
    SELECT order_id, customer_id, order_status,
           order_purchase_timestamp AS purchased,
           order_approved_at AS approved,
           order_delivered_customer_date AS delivered,
           order_estimated_delivery_date AS estimate
    FROM raw_orders WHERE order_id IS NOT NULL
), stg_customers AS (
    SELECT * FROM raw_customers WHERE customer_id IS NOT NULL
), stg_items AS (
    SELECT * FROM raw_order_items WHERE order_id IS NOT NULL
), stg_payments AS (
    SELECT * FROM raw_order_payments WHERE order_id IS NOT NULL
), stg_reviews AS (
    SELECT * FROM raw_order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
), stg_products AS (
    SELECT * FROM raw_products WHERE product_id IS NOT NULL
), stg_categories AS (
    SELECT * FROM raw_product_category_translation
    WHERE product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL
), stg_sellers AS (
    SELECT * FROM raw_sellers WHERE seller_id IS NOT NULL
)"""

_ENRICHED = f"""{_STAGED},
scores AS (
    SELECT order_id,
           {_round_ratio('SUM(review_score)', 'COUNT(review_score)', 2)} AS avg_review_score
    FROM stg_reviews GROUP BY order_id
), enriched AS (
    SELECT o.order_id, c.customer_unique_id, c.customer_state, o.order_status, o.purchased,
           CAST(date_trunc('month', o.purchased) AS DATE) AS order_month,
           date_diff('day', CAST(o.purchased AS DATE), CAST(o.delivered AS DATE))
               AS actual_delivery_days,
           date_diff('day', CAST(o.purchased AS DATE), CAST(o.estimate AS DATE))
               AS estimated_delivery_days,
           CASE WHEN o.delivered IS NULL OR o.estimate IS NULL THEN NULL
                ELSE o.delivered <= o.estimate END AS is_on_time,
           date_diff('day', CAST(o.estimate AS DATE), CAST(o.delivered AS DATE)) AS days_late,
           s.avg_review_score
    FROM stg_orders o
    LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
    LEFT JOIN scores s ON o.order_id = s.order_id
), financials AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, s.seller_state,
           s.seller_city, p.product_category_name,
           COALESCE(t.product_category_name_english, p.product_category_name)
               AS product_category_english,
           i.price, i.freight_value
    FROM stg_items i
    LEFT JOIN stg_products p ON i.product_id = p.product_id
    LEFT JOIN stg_categories t ON p.product_category_name = t.product_category_name
    LEFT JOIN stg_sellers s ON i.seller_id = s.seller_id
)"""

ORDER_PERFORMANCE_SQL = f"""
WITH {_ENRICHED}
SELECT order_id, customer_unique_id, customer_state, order_status, purchased AS order_purchase_at,
       order_month, actual_delivery_days, estimated_delivery_days, is_on_time, days_late,
       avg_review_score,
       CASE WHEN order_status = 'delivered' AND is_on_time THEN 'On Time'
            WHEN order_status = 'delivered' AND NOT is_on_time THEN 'Late'
            WHEN order_status IN ('canceled', 'unavailable') THEN 'Cancelled'
            WHEN order_status IN ('shipped', 'processing', 'invoiced', 'approved', 'created')
                THEN 'In Progress'
            ELSE 'Unknown' END AS delivery_status
FROM enriched
"""

SELLER_PERFORMANCE_SQL = f"""
WITH {_ENRICHED},
seller_orders AS (
    SELECT f.seller_id, f.seller_state, f.seller_city, f.order_id,
           SUM({_cents('f.price')}) AS rev, SUM({_cents('f.freight_value')}) AS freight,
           COUNT(f.order_item_id) AS items,
           MAX(e.avg_review_score) AS score, BOOL_OR(e.is_on_time) AS on_time
    FROM financials f LEFT JOIN enriched e ON f.order_id = e.order_id
    GROUP BY f.seller_id, f.seller_state, f.seller_city, f.order_id
)
SELECT seller_id, seller_state, seller_city,
       COUNT(DISTINCT order_id) AS total_orders,
       CAST(SUM(items) AS BIGINT) AS total_items_sold,
       SUM(rev) / 100.0 AS total_revenue,
       {_round_ratio('SUM(rev)', '100 * COUNT(rev)', 2)} AS avg_order_revenue,
       SUM(freight) / 100.0 AS total_freight,
       {_round_ratio(_cents('SUM(score)'), '100 * COUNT(score)', 2)} AS avg_review_score,
       {_round_ratio('100 * COUNT(*) FILTER (WHERE on_time)', 'COUNT(on_time)', 2)}
           AS on_time_delivery_pct
FROM seller_orders
GROUP BY seller_id, seller_state, seller_city
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH {_ENRICHED}
SELECT product_category_english AS category,
       COUNT(DISTINCT order_id) AS total_orders,
       COUNT(DISTINCT product_id) AS unique_products,
       COUNT(order_item_id) AS total_items_sold,
       SUM({_cents('price')}) / 100.0 AS total_revenue,
       {_round_ratio(f"SUM({_cents('price')})", '100 * COUNT(price)', 2)} AS avg_item_price,
       SUM({_cents('freight_value')}) / 100.0 AS total_freight,
       {_round_ratio(f"SUM({_cents('freight_value')})", '100 * COUNT(freight_value)', 2)}
           AS avg_freight,
       {_round_ratio(f"100 * SUM({_cents('freight_value')})", f"SUM({_cents('price')})", 2)}
           AS freight_to_revenue_pct
FROM financials
WHERE product_category_english IS NOT NULL
GROUP BY product_category_english
ORDER BY total_revenue DESC, category
"""

PAYMENT_ANALYSIS_SQL = f"""
WITH {_STAGED}
SELECT payment_type, payment_installments,
       COUNT(DISTINCT order_id) AS order_count,
       SUM({_cents('payment_value')}) / 100.0 AS total_value,
       {_round_ratio(f"SUM({_cents('payment_value')})", '100 * COUNT(payment_value)', 2)}
           AS avg_value
FROM stg_payments
GROUP BY payment_type, payment_installments
ORDER BY payment_type NULLS LAST, payment_installments NULLS LAST
"""

ORDER_PAYMENT_TOTALS_SQL = f"""
WITH {_STAGED}
SELECT order_id, SUM({_cents('payment_value')}) / 100.0 AS total_payment_value,
       MAX(payment_installments) AS max_installments,
       COUNT(DISTINCT payment_type) AS payment_types_count
FROM stg_payments GROUP BY order_id
"""

CUSTOMER_RFM_SQL = f"""
WITH orders AS (
    SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL
), people AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers
), revenue AS (
    SELECT order_id, SUM({_cents('price')}) AS rev
    FROM (SELECT DISTINCT * FROM raw_order_items WHERE order_id IS NOT NULL)
    GROUP BY order_id
), latest AS (
    SELECT MAX(order_purchase_timestamp) AS ts FROM raw_orders
)
SELECT p.customer_unique_id,
       MAX(o.order_purchase_timestamp) AS last_purchase_at,
       CAST(date_diff('day', CAST(MAX(o.order_purchase_timestamp) AS DATE),
                      CAST((SELECT ts FROM latest) AS DATE)) AS INTEGER) AS recency_days,
       COUNT(DISTINCT o.order_id) AS frequency,
       COALESCE(SUM(r.rev), 0) / 100.0 AS monetary
FROM orders o
JOIN people p ON o.customer_id = p.customer_id
LEFT JOIN revenue r ON o.order_id = r.order_id
GROUP BY p.customer_unique_id
"""

COHORT_RETENTION_SQL = """
WITH purchases AS (
    SELECT DISTINCT p.customer_unique_id AS person,
           CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m
    FROM (SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL) o
    JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers) p
      ON o.customer_id = p.customer_id
), firsts AS (
    SELECT person, MIN(m) AS cohort_month FROM purchases GROUP BY person
), sizes AS (
    SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort_month
)
SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, p.m) AS INTEGER) AS months_since,
       s.cohort_size,
       COUNT(*) AS active_customers,
       ROUND(CAST(100 * COUNT(*) AS DECIMAL(38, 6)) / s.cohort_size, 2)::DOUBLE AS retention_pct
FROM purchases p JOIN firsts f ON p.person = f.person
JOIN sizes s ON f.cohort_month = s.cohort_month
GROUP BY f.cohort_month, months_since, s.cohort_size
"""

REFERENTIAL_INTEGRITY_SQL = """
WITH rel(relation, child_key) AS (
    SELECT 'items_to_orders', order_id FROM raw_order_items
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
    UNION ALL
    SELECT 'payments_to_orders', order_id FROM raw_order_payments
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
    UNION ALL
    SELECT 'reviews_to_orders', order_id FROM raw_order_reviews
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
    UNION ALL
    SELECT 'orders_to_customers', customer_id FROM raw_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
    UNION ALL
    SELECT 'items_to_products', product_id FROM raw_order_items
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL)
    UNION ALL
    SELECT 'items_to_sellers', seller_id FROM raw_order_items
    WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM raw_sellers WHERE seller_id IS NOT NULL)
    UNION ALL
    SELECT 'products_to_categories', product_category_name FROM raw_products
    WHERE product_category_name IS NOT NULL AND product_category_name NOT IN
        (SELECT product_category_name FROM raw_product_category_translation WHERE product_category_name IS NOT NULL)
    UNION ALL
    SELECT 'orders_without_items', order_id FROM raw_orders
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_order_items WHERE order_id IS NOT NULL)
), names(relation) AS (
    VALUES ('items_to_orders'), ('payments_to_orders'), ('reviews_to_orders'),
           ('orders_to_customers'), ('items_to_products'), ('items_to_sellers'),
           ('products_to_categories'), ('orders_without_items')
)
SELECT n.relation, COUNT(r.child_key) AS orphan_rows, COUNT(DISTINCT r.child_key) AS orphan_keys
FROM names n LEFT JOIN rel r ON n.relation = r.relation
GROUP BY n.relation
"""


SELLER_MONTHLY_REVENUE_SQL = f"""
WITH items AS (SELECT DISTINCT * FROM raw_order_items WHERE order_id IS NOT NULL),
orders AS (SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL)
SELECT i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month,
       COUNT(DISTINCT i.order_id) AS orders, COUNT(*) AS items,
       SUM({_cents('i.price')}) / 100.0 AS revenue,
       SUM({_cents('i.freight_value')}) / 100.0 AS freight
FROM items i JOIN orders o ON i.order_id = o.order_id
GROUP BY 1, 2
"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""
WITH items AS (SELECT DISTINCT * FROM raw_order_items WHERE order_id IS NOT NULL),
orders AS (SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL)
SELECT COALESCE(t.product_category_name_english, p.product_category_name) AS category,
       CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month,
       COUNT(DISTINCT i.order_id) AS orders, COUNT(*) AS items,
       SUM({_cents('i.price')}) / 100.0 AS revenue
FROM items i JOIN orders o ON i.order_id = o.order_id
LEFT JOIN raw_products p ON i.product_id = p.product_id
LEFT JOIN raw_product_category_translation t ON p.product_category_name = t.product_category_name
GROUP BY 1, 2
"""

STATE_DELIVERY_PERFORMANCE_SQL = f"""
WITH {_ENRICHED}
SELECT upper(trim(customer_state)) AS state,
       COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT CASE WHEN order_status = 'delivered' THEN order_id END) AS delivered_orders,
       {_round_ratio('SUM(actual_delivery_days)', 'COUNT(actual_delivery_days)', 1)} AS avg_delivery_days,
       {_round_ratio('SUM(days_late)', 'COUNT(days_late)', 2)} AS avg_days_late,
       {_round_ratio('100 * COUNT(*) FILTER (WHERE is_on_time)', 'COUNT(is_on_time)', 2)} AS on_time_pct,
       {_round_ratio(_cents('SUM(avg_review_score)'), '100 * COUNT(avg_review_score)', 2)}
           AS avg_review_score
FROM enriched
GROUP BY 1
"""

SHIPPING_LIMIT_COMPLIANCE_SQL = f"""
WITH items AS (SELECT DISTINCT * FROM raw_order_items WHERE order_id IS NOT NULL),
orders AS (SELECT DISTINCT * FROM raw_orders
           WHERE order_id IS NOT NULL AND order_delivered_carrier_date IS NOT NULL)
SELECT i.seller_id, COUNT(*) AS items,
       COUNT(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date)
           AS late_handover_items,
       {_round_ratio('100 * COUNT(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date)', 'COUNT(*)', 2)}
           AS late_handover_pct
FROM items i JOIN orders o ON i.order_id = o.order_id
GROUP BY 1
"""

FREIGHT_BY_WEIGHT_BAND_SQL = f"""
WITH items AS (SELECT DISTINCT * FROM raw_order_items WHERE order_id IS NOT NULL)
SELECT CASE WHEN p.product_weight_g IS NULL THEN 'unknown'
            WHEN p.product_weight_g <= 250 THEN '0-250'
            WHEN p.product_weight_g <= 1000 THEN '250-1000'
            WHEN p.product_weight_g <= 5000 THEN '1000-5000'
            WHEN p.product_weight_g <= 20000 THEN '5000-20000'
            ELSE '20000+' END AS band,
       COUNT(*) AS items,
       {_round_ratio(f"SUM({_cents('i.freight_value')})", '100 * COUNT(i.freight_value)', 2)} AS avg_freight,
       {_round_ratio(f"100 * SUM({_cents('i.freight_value')})", f"SUM({_cents('i.price')})", 2)}
           AS freight_to_price_pct
FROM items i LEFT JOIN raw_products p ON i.product_id = p.product_id
GROUP BY 1
"""

REVIEW_RESPONSE_TIME_SQL = f"""
WITH r AS (
    SELECT DISTINCT * FROM raw_order_reviews
    WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND review_score IS NOT NULL
), lags AS (
    SELECT review_score,
           date_diff('microsecond', review_creation_date, review_answer_timestamp) AS us
    FROM r
)
SELECT review_score, COUNT(*) AS reviews,
       {_round_ratio('SUM(us)', 'COUNT(us) * 3600000000', 2)} AS avg_response_hours,
       {_round_ratio('100 * COUNT(*) FILTER (WHERE us <= 24 * 3600000000)', 'COUNT(*)', 2)}
           AS answered_within_24h_pct
FROM lags GROUP BY 1
"""

ORDER_WEEKDAY_HOUR_COUNTS_SQL = """
SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS weekday,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour,
       COUNT(DISTINCT order_id) AS orders
FROM raw_orders WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
"""

DAYS_LATE_DISTRIBUTION_SQL = f"""
WITH {_ENRICHED}
SELECT days_late, COUNT(*) AS orders FROM enriched
WHERE days_late IS NOT NULL GROUP BY 1 ORDER BY 1
"""

RAW_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
    for t in (
        "raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews",
        "raw_customers", "raw_sellers", "raw_products", "raw_product_category_translation",
    )
)


ORDER_REVIEW_SCORES_SQL = f"""
WITH {_STAGED}
SELECT order_id, {_round_ratio('SUM(review_score)', 'COUNT(review_score)', 2)} AS avg_review_score
FROM stg_reviews GROUP BY order_id
"""

ORDER_REVENUE_SQL = f"""
SELECT order_id, SUM({_cents('price')}) / 100.0 AS order_revenue
FROM raw_order_items WHERE order_id IS NOT NULL GROUP BY order_id
"""

KPI_TILES_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL})
SELECT SUM({_cents('total_revenue')}) / 100.0 AS total_revenue,
       CAST(SUM(total_orders) AS BIGINT) AS total_orders,
       {_round_ratio(f"SUM({_cents('avg_order_value')})", '100 * COUNT(avg_order_value)', 2)}
           AS avg_order_value,
       {_round_ratio(f"SUM({_cents('on_time_pct')})", '100 * COUNT(on_time_pct)', 2)} AS on_time_pct,
       {_round_ratio(f"SUM({_cents('avg_review_score')})", '100 * COUNT(avg_review_score)', 2)}
           AS avg_review_score
FROM m
"""

PAYMENT_MIX_SQL = f"""
WITH pa AS ({PAYMENT_ANALYSIS_SQL}),
t AS (SELECT payment_type, CAST(SUM(order_count) AS BIGINT) AS order_count,
             SUM({_cents('total_value')}) AS c
      FROM pa GROUP BY payment_type)
SELECT payment_type, order_count, c / 100.0 AS total_value,
       {_round_ratio('100 * c', '(SELECT SUM(c) FROM t)', 2)} AS value_share_pct
FROM t
"""

TOP_CATEGORIES_SQL = f"""
WITH c AS ({CATEGORY_PERFORMANCE_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, category) AS INTEGER) AS rank,
       category, total_orders, total_revenue
FROM c ORDER BY rank LIMIT 20
"""

TOP_SELLERS_SQL = f"""
WITH s AS ({SELLER_PERFORMANCE_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, seller_id) AS INTEGER)
           AS rank,
       seller_id, seller_state, total_revenue, total_orders, on_time_delivery_pct
FROM s ORDER BY rank LIMIT 20
"""

DELIVERY_STATUS_MIX_SQL = f"""
WITH o AS ({ORDER_PERFORMANCE_SQL})
SELECT delivery_status, COUNT(*) AS orders,
       {_round_ratio('100 * COUNT(*)', '(SELECT COUNT(*) FROM o)', 2)} AS share_pct
FROM o GROUP BY delivery_status
"""

MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH m AS (SELECT order_month, total_revenue, {_cents('total_revenue')} AS c
           FROM ({MONTHLY_REVENUE_SQL})),
g AS (SELECT order_month, total_revenue, c,
             lag(c) OVER (ORDER BY order_month) AS pc,
             SUM(c) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 AS cum
      FROM m)
SELECT order_month, total_revenue, pc / 100.0 AS prev_revenue,
       {_round_ratio('100 * (c - pc)', 'pc', 2)} AS growth_pct,
       cum / 100.0 AS cumulative_revenue
FROM g ORDER BY order_month
"""

ORDER_TIMELINE_ANOMALIES_SQL = """
WITH o AS (SELECT * FROM raw_orders WHERE order_id IS NOT NULL),
flags AS (
    SELECT order_id,
           order_approved_at < order_purchase_timestamp AS approved_before_purchase,
           order_delivered_carrier_date < order_approved_at AS carrier_before_approval,
           order_delivered_customer_date < order_delivered_carrier_date AS delivered_before_carrier,
           order_delivered_customer_date < order_purchase_timestamp AS delivered_before_purchase,
           order_estimated_delivery_date < order_purchase_timestamp AS estimate_before_purchase,
           order_status IS NOT DISTINCT FROM 'delivered'
               AND order_delivered_customer_date IS NULL AS delivered_without_date,
           order_status IS DISTINCT FROM 'delivered'
               AND order_delivered_customer_date IS NOT NULL AS not_delivered_with_date,
           order_status IS NULL OR order_status NOT IN ('created', 'approved', 'invoiced',
               'processing', 'shipped', 'delivered', 'unavailable', 'canceled')
               AS status_not_canonical
    FROM o
)
SELECT rule, COUNT(DISTINCT CASE WHEN hit THEN order_id END) AS orders
FROM flags UNPIVOT (hit FOR rule IN (approved_before_purchase, carrier_before_approval,
    delivered_before_carrier, delivered_before_purchase, estimate_before_purchase,
    delivered_without_date, not_delivered_with_date, status_not_canonical))
GROUP BY rule
"""

REVIEW_SCORE_BY_DELAY_SQL = f"""
WITH o AS ({ORDER_PERFORMANCE_SQL})
SELECT CAST(greatest(-20, least(20, days_late)) AS INTEGER) AS bucket, COUNT(*) AS orders,
       {_round_ratio(_cents('SUM(avg_review_score)'), '100 * COUNT(avg_review_score)', 2)}
           AS avg_review_score,
       {_round_ratio('100 * COUNT(*) FILTER (WHERE avg_review_score <= 2)', 'COUNT(avg_review_score)', 2)}
           AS low_review_pct
FROM o WHERE order_status = 'delivered' AND days_late IS NOT NULL
GROUP BY 1
"""


STAGE_ORDERS_SQL = """
SELECT order_id, customer_id, order_status,
       order_purchase_timestamp AS order_purchase_at, order_approved_at,
       order_delivered_carrier_date AS delivered_carrier_at,
       order_delivered_customer_date AS delivered_customer_at,
       order_estimated_delivery_date AS estimated_delivery_at
FROM raw_orders WHERE order_id IS NOT NULL
"""

STAGE_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date AS shipping_limit_at,
       price, freight_value, price + freight_value AS total_item_value
FROM raw_order_items WHERE order_id IS NOT NULL
"""

STAGE_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM raw_order_payments WHERE order_id IS NOT NULL
"""

STAGE_REVIEWS_SQL = """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date AS review_created_at, review_answer_timestamp AS review_answered_at
FROM raw_order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
"""

STAGE_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM raw_customers WHERE customer_id IS NOT NULL
"""

STAGE_SELLERS_SQL = """
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state
FROM raw_sellers WHERE seller_id IS NOT NULL
"""

STAGE_PRODUCTS_SQL = """
SELECT product_id, product_category_name,
       CAST(ROUND(CAST(product_name_lenght AS DOUBLE)) AS INTEGER) AS product_name_length,
       CAST(ROUND(CAST(product_description_lenght AS DOUBLE)) AS INTEGER)
           AS product_description_length,
       CAST(ROUND(CAST(product_photos_qty AS DOUBLE)) AS INTEGER) AS product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM raw_products WHERE product_id IS NOT NULL
"""

STAGE_CATEGORIES_SQL = """
SELECT product_category_name, product_category_name_english
FROM raw_product_category_translation
WHERE product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL
"""

TRANSLATE_CATEGORIES_SQL = f"""
WITH p AS ({STAGE_PRODUCTS_SQL}), c AS ({STAGE_CATEGORIES_SQL})
SELECT p.*, COALESCE(c.product_category_name_english, p.product_category_name)
           AS product_category_english
FROM p LEFT JOIN c ON p.product_category_name = c.product_category_name
"""

ITEM_FINANCIALS_SQL = f"""
WITH {_ENRICHED}, totals AS ({ORDER_PAYMENT_TOTALS_SQL})
SELECT f.order_id, f.order_item_id, f.product_id, f.seller_id, f.seller_state, f.seller_city,
       f.product_category_name, f.product_category_english, f.price, f.freight_value,
       f.price + f.freight_value AS total_item_value, t.total_payment_value,
       t.max_installments, t.payment_types_count
FROM financials f LEFT JOIN totals t ON f.order_id = t.order_id
"""

SELLER_ORDERS_SQL = f"""
WITH {_ENRICHED}
SELECT f.seller_id, f.seller_state, f.seller_city, f.order_id,
       SUM({_cents('f.price')}) / 100.0 AS order_revenue,
       SUM({_cents('f.freight_value')}) / 100.0 AS order_freight,
       COUNT(f.order_item_id) AS items_in_order,
       MAX(e.avg_review_score) AS avg_review_score, BOOL_OR(e.is_on_time) AS is_on_time
FROM financials f LEFT JOIN enriched e ON f.order_id = e.order_id
GROUP BY 1, 2, 3, 4
"""

ON_TIME_RATE_SQL = f"""
WITH {_ENRICHED}
SELECT order_month,
       {_round_ratio('100 * COUNT(*) FILTER (WHERE is_on_time)', 'COUNT(is_on_time)', 2)}
           AS on_time_pct
FROM enriched WHERE purchased IS NOT NULL GROUP BY order_month
"""

APPROVAL_LAG_SQL = f"""
WITH first_type AS (
    SELECT order_id, arg_min(payment_type, payment_sequential) AS payment_type
    FROM raw_order_payments GROUP BY order_id
), o AS (
    SELECT DISTINCT * FROM raw_orders
    WHERE order_id IS NOT NULL AND order_approved_at IS NOT NULL
), lags AS (
    SELECT o.order_id, f.payment_type,
           date_diff('microsecond', o.order_purchase_timestamp, o.order_approved_at) AS us
    FROM o JOIN first_type f ON o.order_id = f.order_id
)
SELECT payment_type, COUNT(DISTINCT order_id) AS orders,
       {_round_ratio('SUM(us)', 'COUNT(us) * 3600000000', 2)} AS avg_approval_hours,
       {_round_ratio('MAX(us)', '3600000000', 2)} AS max_approval_hours
FROM lags GROUP BY payment_type
"""

SELLER_CUSTOMER_STATE_FLOWS_SQL = f"""
WITH {_ENRICHED},
j AS (
    SELECT upper(trim(f.seller_state)) AS seller_state, upper(trim(e.customer_state)) AS customer_state,
           f.order_id, f.freight_value, e.actual_delivery_days, e.is_on_time
    FROM financials f JOIN enriched e ON f.order_id = e.order_id
), per_order AS (
    SELECT seller_state, customer_state, order_id, COUNT(*) AS items,
           SUM({_cents('freight_value')}) AS fc, COUNT(freight_value) AS fn,
           MAX(actual_delivery_days) AS days, BOOL_OR(is_on_time) AS on_time
    FROM j GROUP BY 1, 2, 3
)
SELECT seller_state, customer_state, COUNT(*) AS orders, CAST(SUM(items) AS BIGINT) AS items,
       {_round_ratio('SUM(fc)', '100 * SUM(fn)', 2)} AS avg_freight,
       {_round_ratio('SUM(days)', 'COUNT(days)', 1)} AS avg_delivery_days,
       {_round_ratio('100 * COUNT(*) FILTER (WHERE on_time)', 'COUNT(on_time)', 2)} AS on_time_pct
FROM per_order GROUP BY 1, 2
"""

SELLER_RANK_BY_STATE_SQL = f"""
WITH s AS (SELECT seller_state, seller_id, total_revenue, {_cents('total_revenue')} AS c
           FROM ({SELLER_PERFORMANCE_SQL}))
SELECT seller_state, seller_id, total_revenue,
       CAST(row_number() OVER (PARTITION BY seller_state
                               ORDER BY total_revenue DESC NULLS LAST, seller_id) AS INTEGER)
           AS state_rank,
       {_round_ratio('100 * c', 'SUM(c) OVER (PARTITION BY seller_state)', 2)} AS state_share_pct
FROM s
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {_ENRICHED},
p AS (
    SELECT product_category_english AS category, product_id,
           SUM({_cents('price')}) AS c, COUNT(*) AS items
    FROM financials
    WHERE product_id IS NOT NULL AND product_category_english IS NOT NULL
    GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY c DESC NULLS LAST, product_id)
        AS rk
    FROM p
)
SELECT category, CAST(rk AS INTEGER) AS rank, product_id, c / 100.0 AS revenue, items
FROM r WHERE rk <= 5
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH per_order AS (
    SELECT order_id, COUNT(DISTINCT order_item_id) AS basket_size, SUM({_cents('price')}) AS c
    FROM (SELECT DISTINCT * FROM raw_order_items WHERE order_id IS NOT NULL)
    GROUP BY order_id
), sizes AS (
    SELECT basket_size, COUNT(*) AS orders, SUM(c) AS c FROM per_order GROUP BY basket_size
)
SELECT basket_size, orders, c / 100.0 AS revenue,
       {_round_ratio('100 * c', '(SELECT SUM(c) FROM sizes)', 2)} AS revenue_share_pct
FROM sizes
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH i AS (
    SELECT order_id, SUM({_cents('COALESCE(price, 0) + COALESCE(freight_value, 0)')}) AS ic
    FROM (SELECT DISTINCT * FROM raw_order_items WHERE order_id IS NOT NULL) GROUP BY order_id
), p AS (
    SELECT order_id, SUM({_cents('COALESCE(payment_value, 0)')}) AS pc
    FROM (SELECT DISTINCT * FROM raw_order_payments WHERE order_id IS NOT NULL) GROUP BY order_id
)
SELECT i.order_id, ic / 100.0 AS item_total, pc / 100.0 AS paid, (pc - ic) / 100.0 AS difference
FROM i JOIN p ON i.order_id = p.order_id
WHERE ABS(pc - ic) > 1
"""

NEW_VS_RETURNING_SQL = """
WITH p AS (
    SELECT DISTINCT o.order_id, c.customer_unique_id AS person,
           CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m
    FROM (SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL) o
    JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers) c
      ON o.customer_id = c.customer_id
), f AS (SELECT person, MIN(m) AS first_m FROM p GROUP BY person)
SELECT p.m AS order_month,
       COUNT(DISTINCT CASE WHEN p.m = f.first_m THEN p.person END) AS new_customers,
       COUNT(DISTINCT CASE WHEN p.m > f.first_m THEN p.person END) AS returning_customers,
       COUNT(DISTINCT CASE WHEN p.m = f.first_m THEN p.order_id END) AS new_orders,
       COUNT(DISTINCT CASE WHEN p.m > f.first_m THEN p.order_id END) AS returning_orders
FROM p JOIN f ON p.person = f.person
GROUP BY p.m
"""

PRODUCT_PAIR_COOCCURRENCE_SQL = """
WITH b AS (
    SELECT DISTINCT order_id, product_id FROM raw_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, c.product_id AS product_b, COUNT(*) AS orders
FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""


DELIVERY_KPIS_SQL = f"""
WITH o AS ({STAGE_ORDERS_SQL})
SELECT o.*,
       date_diff('day', CAST(order_purchase_at AS DATE), CAST(delivered_customer_at AS DATE))
           AS actual_delivery_days,
       date_diff('day', CAST(order_purchase_at AS DATE), CAST(estimated_delivery_at AS DATE))
           AS estimated_delivery_days,
       delivered_customer_at <= estimated_delivery_at AS is_on_time,
       date_diff('day', CAST(estimated_delivery_at AS DATE), CAST(delivered_customer_at AS DATE))
           AS days_late
FROM o
"""

ORDERS_ENRICHED_SQL = f"""
WITH k AS ({DELIVERY_KPIS_SQL}), c AS ({STAGE_CUSTOMERS_SQL}),
s AS ({ORDER_REVIEW_SCORES_SQL})
SELECT k.order_id, k.customer_id, c.customer_unique_id, c.customer_state, c.customer_city,
       k.order_status, k.order_purchase_at, k.order_approved_at, k.delivered_carrier_at,
       k.delivered_customer_at, k.estimated_delivery_at, s.avg_review_score,
       k.actual_delivery_days, k.estimated_delivery_days, k.is_on_time, k.days_late
FROM k LEFT JOIN c ON k.customer_id = c.customer_id LEFT JOIN s ON k.order_id = s.order_id
"""

DELIVERY_STATUS_SQL = f"""
SELECT order_id, order_status, is_on_time, delivery_status FROM ({ORDER_PERFORMANCE_SQL})
"""

RAW_DUPLICATE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, COUNT(*) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
       COUNT(*) FILTER (WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)})
         - (SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {t}
                                  WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)}))
           AS key_repeats
FROM {t}"""
    for t, keys in (
        ("raw_orders", ("order_id",)),
        ("raw_order_items", ("order_id", "order_item_id")),
        ("raw_order_payments", ("order_id", "payment_sequential")),
        ("raw_order_reviews", ("review_id", "order_id")),
        ("raw_customers", ("customer_id",)),
        ("raw_sellers", ("seller_id",)),
        ("raw_products", ("product_id",)),
        ("raw_product_category_translation", ("product_category_name",)),
    )
)

STREAM_DAILY_ORDER_INTAKE_SQL = """
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, order_status,
       COUNT(DISTINCT order_id) AS orders
FROM raw_orders GROUP BY 1, 2
"""

STREAM_DEDUPE_ORDERS_SQL = "SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL"

STREAM_SELLER_REVENUE_SQL = f"""
SELECT seller_id, COUNT(*) AS items, COUNT(DISTINCT order_id) AS orders,
       SUM({_cents('price')}) / 100.0 AS revenue
FROM (SELECT DISTINCT * FROM raw_order_items WHERE order_id IS NOT NULL)
GROUP BY seller_id
"""

STREAM_REVIEW_ALERTS_SQL = """
WITH r AS (
    SELECT review_id, order_id, any_value(review_score) AS review_score,
           any_value(review_creation_date) AS review_creation_date
    FROM raw_order_reviews
    WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND review_score IN (1, 2)
    GROUP BY review_id, order_id
)
SELECT r.review_id, r.order_id, r.review_score, r.review_creation_date, o.order_status
FROM r LEFT JOIN (SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL) o
  ON r.order_id = o.order_id
"""

STREAM_HOURLY_REVENUE_SQL = f"""
WITH j AS (
    SELECT DISTINCT i.*, date_trunc('hour', o.order_purchase_timestamp) AS purchase_hour
    FROM raw_order_items i
    JOIN (SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL) o
      ON i.order_id = o.order_id
)
SELECT purchase_hour, COUNT(DISTINCT order_id) AS orders,
       SUM({_cents('price')}) / 100.0 AS revenue
FROM j GROUP BY purchase_hour
"""

DELIVERY_PROMISE_ACCURACY_SQL = f"""
WITH e AS (
    SELECT DISTINCT upper(trim(customer_state)) AS state,
           CAST(date_trunc('month', order_purchase_at) AS DATE) AS order_month,
           order_id, estimated_delivery_days, actual_delivery_days, is_on_time
    FROM ({ORDERS_ENRICHED_SQL})
    WHERE order_status = 'delivered' AND actual_delivery_days IS NOT NULL
      AND estimated_delivery_days IS NOT NULL AND is_on_time IS NOT NULL
)
SELECT state, order_month, COUNT(DISTINCT order_id) AS delivered_orders,
       {_round_ratio('SUM(estimated_delivery_days)', 'COUNT(*)', 1)} AS avg_promised_days,
       {_round_ratio('SUM(actual_delivery_days)', 'COUNT(*)', 1)} AS avg_actual_days,
       {_round_ratio('SUM(estimated_delivery_days - actual_delivery_days)', 'COUNT(*)', 1)}
           AS avg_margin_days,
       {_round_ratio('100 * COUNT(*) FILTER (WHERE NOT is_on_time)', 'COUNT(*)', 2)} AS late_pct
FROM e GROUP BY 1, 2
"""

REPEAT_PURCHASE_INTERVAL_SQL = """
WITH p AS (
    SELECT DISTINCT o.order_id, o.order_purchase_timestamp AS ts, c.customer_unique_id AS person
    FROM (SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL) o
    JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers) c
      ON o.customer_id = c.customer_id
), g AS (
    SELECT person,
           date_diff('day', CAST(lag(ts) OVER (PARTITION BY person ORDER BY ts, order_id) AS DATE),
                     CAST(ts AS DATE)) AS gap
    FROM p
)
SELECT CAST(gap AS INTEGER) AS interval_days, COUNT(*) AS gaps,
       COUNT(DISTINCT person) AS customers
FROM g WHERE gap IS NOT NULL GROUP BY 1
"""


_RAW_FIRST_COLUMNS = (
    ("raw_orders", "order_id"), ("raw_order_items", "order_id"),
    ("raw_order_payments", "order_id"), ("raw_order_reviews", "review_id"),
    ("raw_customers", "customer_id"), ("raw_sellers", "seller_id"),
    ("raw_products", "product_id"),
    ("raw_product_category_translation", "product_category_name"),
)

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, 'unique' AS check_name,
       COUNT(*) AS failures, COUNT(*) = 0 AS passed
FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1)"""
    for t, c in _RAW_FIRST_COLUMNS
)

CHECK_NO_DUPLICATES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, 'no_duplicates' AS check_name,
       COUNT(*) - COUNT(DISTINCT {c}) AS failures, COUNT(*) - COUNT(DISTINCT {c}) = 0 AS passed
FROM {t}"""
    for t, c in _RAW_FIRST_COLUMNS
)

CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'raw_orders' AS table_name, 'order_status' AS column_name,
       'accepted_values' AS check_name, COUNT(DISTINCT order_status) AS failures,
       COUNT(DISTINCT order_status) = 0 AS passed
FROM raw_orders WHERE order_status NOT IN ('created', 'approved', 'invoiced', 'processing',
                                           'shipped', 'delivered', 'unavailable', 'canceled')
UNION ALL
SELECT 'raw_order_payments', 'payment_type', 'accepted_values', COUNT(DISTINCT payment_type),
       COUNT(DISTINCT payment_type) = 0
FROM raw_order_payments
WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
UNION ALL
SELECT 'raw_order_reviews', 'review_score', 'accepted_values', COUNT(DISTINCT review_score),
       COUNT(DISTINCT review_score) = 0
FROM raw_order_reviews WHERE review_score NOT IN (1, 2, 3, 4, 5)
"""

CHECK_ROW_COUNT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, COUNT(*) AS row_count, CAST({m} AS BIGINT) AS minimum,
       {str(inc).lower()} AS inclusive,
       CAST(CASE WHEN COUNT(*) {'>=' if inc else '>'} {m} THEN 0 ELSE 1 END AS BIGINT) AS failures,
       COUNT(*) {'>=' if inc else '>'} {m} AS passed
FROM {t}"""
    for t, m, inc in (
        ("raw_orders", 90000, False), ("raw_order_items", 100000, False),
        ("raw_order_payments", 95000, False), ("raw_order_reviews", 90000, False),
        ("raw_customers", 90000, False), ("raw_sellers", 2500, False),
        ("raw_products", 30000, False), ("raw_product_category_translation", 60, True),
    )
)

CHECK_REQUIRED_VALUES_SQL = """
SELECT v.value, v.value IN (SELECT payment_type FROM raw_order_payments
                            WHERE order_id IS NOT NULL AND payment_type IS NOT NULL) AS present
FROM (VALUES ('credit_card'), ('boleto'), ('voucher'), ('debit_card')) v(value)
"""

REVIEW_COMMENT_TERMS_SQL = """
WITH r AS (
    SELECT DISTINCT * FROM raw_order_reviews
    WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND review_score IS NOT NULL
      AND review_comment_message IS NOT NULL
), g AS (
    SELECT review_id, order_id,
           CASE WHEN review_score IN (1, 2) THEN 'low' WHEN review_score IN (4, 5) THEN 'high' END
               AS score_group,
           regexp_extract_all(review_comment_message, '\\p{L}+') AS terms
    FROM r
), t AS (
    SELECT score_group, review_id, order_id, lower(unnest(terms)) AS term
    FROM g WHERE score_group IS NOT NULL
)
SELECT score_group, term, COUNT(*) AS occurrences,
       COUNT(DISTINCT (review_id, order_id)) AS reviews
FROM t GROUP BY 1, 2
"""


# Columns of each raw table, in order.
_RAW_TABLE_COLUMNS = {
    "raw_orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                   "order_approved_at", "order_delivered_carrier_date",
                   "order_delivered_customer_date", "order_estimated_delivery_date"),
    "raw_order_items": ("order_id", "order_item_id", "product_id", "seller_id",
                        "shipping_limit_date", "price", "freight_value"),
    "raw_order_payments": ("order_id", "payment_sequential", "payment_type",
                           "payment_installments", "payment_value"),
    "raw_order_reviews": ("review_id", "order_id", "review_score", "review_comment_title",
                          "review_comment_message", "review_creation_date",
                          "review_answer_timestamp"),
    "raw_customers": ("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                      "customer_city", "customer_state"),
    "raw_sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "raw_products": ("product_id", "product_category_name", "product_name_lenght",
                     "product_description_lenght", "product_photos_qty", "product_weight_g",
                     "product_length_cm", "product_height_cm", "product_width_cm"),
    "raw_product_category_translation": ("product_category_name",
                                         "product_category_name_english"),
}

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name,
       COUNT(*) FILTER (WHERE {c} IS NULL) AS failures,
       COUNT(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {t}"""
    for t, cols in _RAW_TABLE_COLUMNS.items() for c in cols
)

CHECK_POSITIVE_SQL = f"""
SELECT 'raw_order_items' AS table_name, 'price' AS column_name, 'positive' AS check_name,
       COUNT(*) FILTER (WHERE price <= 0) AS failures,
       COUNT(*) FILTER (WHERE price <= 0) = 0 AS passed
FROM raw_order_items
UNION ALL
SELECT 'seller_performance', 'total_revenue', 'positive',
       COUNT(*) FILTER (WHERE total_revenue <= 0), COUNT(*) FILTER (WHERE total_revenue <= 0) = 0
FROM ({SELLER_PERFORMANCE_SQL})
UNION ALL
SELECT 'monthly_revenue', 'total_revenue', 'positive',
       COUNT(*) FILTER (WHERE total_revenue <= 0), COUNT(*) FILTER (WHERE total_revenue <= 0) = 0
FROM ({MONTHLY_REVENUE_SQL})
"""

# Staging rules per raw table: columns that must be filled, and accepted values.
_STAGING_RULES = {
    "raw_orders": (("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
                   {"order_status": "('created', 'approved', 'invoiced', 'processing', "
                                    "'shipped', 'delivered', 'unavailable', 'canceled')"}),
    "raw_order_items": (("order_id", "product_id", "seller_id", "price"), {}),
    "raw_order_payments": (("order_id", "payment_type", "payment_value"),
                           {"payment_type": "('credit_card', 'boleto', 'voucher', "
                                            "'debit_card', 'not_defined')"}),
    "raw_order_reviews": (("review_id", "order_id", "review_score"),
                          {"review_score": "(1, 2, 3, 4, 5)"}),
    "raw_customers": (("customer_id", "customer_unique_id", "customer_state"), {}),
    "raw_sellers": (("seller_id", "seller_state"), {}),
    "raw_products": (("product_id",), {}),
    "raw_product_category_translation": (("product_category_name",
                                          "product_category_name_english"), {}),
}


def _quarantine_sql(table: str) -> str:
    filled, accepted = _STAGING_RULES[table]
    rules = [(f"not_null:{c}", f"{c} IS NULL") for c in filled]
    rules += [(f"accepted_values:{c}", f"({c} IS NOT NULL AND {c} NOT IN {v})")
              for c, v in accepted.items()]
    parts = [f"SELECT '{table}' AS table_name, '{name}' AS rule, "
             f"COUNT(*) FILTER (WHERE {cond}) AS rows FROM {table}" for name, cond in rules]
    clean = " OR ".join(cond for _, cond in rules)
    parts.append(f"SELECT '{table}', 'clean', COUNT(*) FILTER (WHERE NOT ({clean})) FROM {table}")
    return " UNION ALL ".join(parts)


VALIDATE_AND_QUARANTINE_RAW_SQL = " UNION ALL ".join(_quarantine_sql(t) for t in _STAGING_RULES)

PUBLISH_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{view}' AS view_name, COUNT(*) AS row_count FROM ({statement})"
    for view, statement in (
        ("stg_orders", STAGE_ORDERS_SQL), ("stg_order_items", STAGE_ORDER_ITEMS_SQL),
        ("stg_order_payments", STAGE_PAYMENTS_SQL), ("stg_order_reviews", STAGE_REVIEWS_SQL),
        ("stg_customers", STAGE_CUSTOMERS_SQL), ("stg_sellers", STAGE_SELLERS_SQL),
        ("stg_products", STAGE_PRODUCTS_SQL), ("stg_product_categories", STAGE_CATEGORIES_SQL),
        ("int_orders_enriched", ORDERS_ENRICHED_SQL),
        ("int_order_financials", ITEM_FINANCIALS_SQL),
    )
)

WRITE_MARTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, COUNT(*) AS row_count FROM ({statement})"
    for table, statement in (
        ("mart_monthly_revenue", MONTHLY_REVENUE_SQL),
        ("mart_order_performance", ORDER_PERFORMANCE_SQL),
        ("mart_seller_performance", SELLER_PERFORMANCE_SQL),
        ("mart_product_performance", CATEGORY_PERFORMANCE_SQL),
        ("mart_payment_analysis", PAYMENT_ANALYSIS_SQL),
    )
)

PARTITIONED_ORDER_MART_WRITE_SQL = f"""
SELECT order_month, COUNT(*) AS row_count FROM ({ORDER_PERFORMANCE_SQL}) GROUP BY order_month
"""

RUN_SUMMARY_SQL = f"""
SELECT (SELECT COUNT(*) FROM ({ORDER_PERFORMANCE_SQL})) AS orders,
       COALESCE((SELECT SUM({_cents('total_revenue')}) FROM ({MONTHLY_REVENUE_SQL})), 0) / 100.0
           AS gmv,
       (SELECT COUNT(*) FROM ({SELLER_PERFORMANCE_SQL})) AS sellers,
       (SELECT COUNT(*) FROM ({CATEGORY_PERFORMANCE_SQL})) AS categories
"""


REVIEW_LINKED_ORDER_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT review_id, order_id FROM raw_order_reviews
    WHERE review_id IS NOT NULL AND order_id IS NOT NULL
), hubs AS (
    SELECT review_id, MIN(order_id) AS hub FROM links GROUP BY review_id
), edges AS (
    SELECT l.order_id AS src, h.hub AS dst FROM links l JOIN hubs h USING (review_id)
    WHERE l.order_id <> h.hub
    UNION
    SELECT h.hub, l.order_id FROM links l JOIN hubs h USING (review_id)
    WHERE l.order_id <> h.hub
), reach(node, start) AS (
    SELECT DISTINCT order_id, order_id FROM links
    UNION
    SELECT e.dst, r.start FROM reach r JOIN edges e ON r.node = e.src
), groups AS (
    SELECT node AS order_id, MIN(start) AS group_id FROM reach GROUP BY node
)
SELECT order_id, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size
FROM groups QUALIFY COUNT(*) OVER (PARTITION BY group_id) >= 2
"""


REVENUE_TREND_SQL = f"SELECT order_month, total_revenue FROM ({MONTHLY_REVENUE_SQL}) ORDER BY 1"
ON_TIME_TREND_SQL = f"SELECT order_month, on_time_pct FROM ({MONTHLY_REVENUE_SQL}) ORDER BY 1"
DELIVERY_DAYS_TREND_SQL = (
    f"SELECT order_month, avg_delivery_days FROM ({MONTHLY_REVENUE_SQL}) ORDER BY 1"
)
ORDER_VOLUME_TREND_SQL = f"SELECT order_month, total_orders FROM ({MONTHLY_REVENUE_SQL}) ORDER BY 1"

CHECK_SORTED_SQL = """
SELECT 'monthly_revenue' AS table_name, 'order_month' AS column_name, 'sorted' AS check_name,
       CAST(0 AS BIGINT) AS failures, TRUE AS passed
"""

CHECK_TABLES_EXIST_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, TRUE AS present" for t in _RAW_TABLE_COLUMNS
)

READ_RAW_CSV_SQL = """
SELECT NULLIF(review_id, '') AS review_id, NULLIF(order_id, '') AS order_id,
       CAST(review_score AS VARCHAR) AS review_score,
       NULLIF(review_comment_title, '') AS review_comment_title,
       NULLIF(review_comment_message, '') AS review_comment_message,
       strftime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS review_creation_date,
       strftime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') AS review_answer_timestamp
FROM raw_order_reviews
"""

CATEGORY_CROSS_SELL_LIFT_SQL = f"""
WITH held AS (
    SELECT DISTINCT i.order_id, p.product_category_english AS category
    FROM raw_order_items i JOIN ({TRANSLATE_CATEGORIES_SQL}) p USING (product_id)
    WHERE i.order_id IS NOT NULL AND p.product_category_english IS NOT NULL
), single AS (SELECT category, COUNT(*) AS orders FROM held GROUP BY 1)
SELECT a.category AS category_a, b.category AS category_b, x.orders AS orders_a, y.orders AS orders_b,
       COUNT(*) AS orders_both,
       COUNT(*) * CAST((SELECT COUNT(DISTINCT order_id) FROM held) AS DOUBLE) / (x.orders * y.orders) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.category < b.category
JOIN single x ON x.category = a.category JOIN single y ON y.category = b.category
GROUP BY a.category, b.category, x.orders, y.orders
"""

DAILY_OPEN_ORDERS_SQL = """
WITH o AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_orders)
    WHERE COALESCE(LOWER(TRIM(order_status)), '') NOT IN ('canceled', 'unavailable')
      AND (COALESCE(LOWER(TRIM(order_status)), '') <> 'delivered' OR order_delivered_customer_date IS NOT NULL)
), days AS (
    SELECT CAST(UNNEST(generate_series(MIN(CAST(order_purchase_timestamp AS DATE)),
           MAX(CAST(order_purchase_timestamp AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM o
)
SELECT day,
       COUNT(order_purchase_timestamp) FILTER (order_delivered_carrier_date IS NULL
           OR order_delivered_carrier_date >= day + INTERVAL 1 DAY) AS awaiting_handover,
       COUNT(order_purchase_timestamp) FILTER (order_delivered_carrier_date < day + INTERVAL 1 DAY) AS in_transit
FROM days LEFT JOIN o ON order_purchase_timestamp < day + INTERVAL 1 DAY
    AND (order_delivered_customer_date IS NULL OR order_delivered_customer_date >= day + INTERVAL 1 DAY)
GROUP BY day
"""

CUSTOMER_PLACE_HISTORY_SQL = """
WITH bought AS (
    SELECT c.customer_unique_id AS person, o.customer_id AS key, o.order_purchase_timestamp AS bought_at,
           c.customer_zip_code_prefix AS zip, UPPER(c.customer_state) AS state
    FROM (SELECT DISTINCT * FROM raw_orders) o JOIN (SELECT DISTINCT * FROM raw_customers) c USING (customer_id)
), numbered AS (
    SELECT *, ROW_NUMBER() OVER w AS n, LAG(zip) OVER w AS zip_before, LAG(state) OVER w AS state_before
    FROM bought WINDOW w AS (PARTITION BY person ORDER BY bought_at NULLS FIRST, key)
), marked AS (
    SELECT *, SUM(CASE WHEN n = 1 OR zip IS DISTINCT FROM zip_before OR state IS DISTINCT FROM state_before
                       THEN 1 ELSE 0 END) OVER (PARTITION BY person ORDER BY n) AS period
    FROM numbered
), periods AS (
    SELECT person, period, ANY_VALUE(zip) AS zip, ANY_VALUE(state) AS state, ARG_MIN_NULL(bought_at, n) AS since,
           COUNT(*) AS orders
    FROM marked GROUP BY person, period
)
SELECT person AS customer_unique_id, CAST(period AS INTEGER) AS period, zip AS zip_code_prefix, state,
       since AS valid_from, LEAD(since) OVER (PARTITION BY person ORDER BY period) AS valid_to, orders
FROM periods
"""

SALE_TIME_SELLER_RATING_SQL = """
WITH pairs AS (SELECT DISTINCT order_id, seller_id FROM raw_order_items WHERE order_id IS NOT NULL),
sales AS (
    SELECT order_id, seller_id, MIN(order_purchase_timestamp) AS sold_at
    FROM pairs JOIN raw_orders USING (order_id) GROUP BY ALL
), reviews AS (
    SELECT seller_id, review_answer_timestamp AS answered, review_score
    FROM pairs JOIN (SELECT DISTINCT * FROM raw_order_reviews WHERE review_score IS NOT NULL) USING (order_id)
)
SELECT order_id, s.seller_id, sold_at, COUNT(review_score) AS reviews_before, AVG(review_score) AS rating_before
FROM sales s LEFT JOIN reviews r ON r.seller_id = s.seller_id AND answered < sold_at
GROUP BY ALL
"""

SELLER_TRANSIT_PEAKS_SQL = """
WITH trips AS (
    SELECT seller_id, order_delivered_carrier_date AS a, order_delivered_customer_date AS b, ROW_NUMBER() OVER () AS trip
    FROM (SELECT DISTINCT order_id, seller_id FROM raw_order_items) JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
    WHERE order_delivered_carrier_date < order_delivered_customer_date
), levels AS (  -- the number under way changes upwards only when a trip starts
    SELECT t.seller_id, t.a, t.trip, COUNT(*) AS level, COUNT(*) FILTER (o.a < t.a OR o.trip < t.trip) AS earlier
    FROM trips t JOIN trips o ON o.seller_id = t.seller_id AND o.a <= t.a AND t.a < o.b
    GROUP BY ALL
)
SELECT seller_id, COUNT(*) AS trips, MAX(level) AS peak, MIN_BY(a, (-level, a)) AS peak_at, CAST(SUM(earlier) AS BIGINT) AS overlapping_pairs
FROM levels GROUP BY seller_id
"""

SECOND_PURCHASE_CURVE_SQL = """
WITH bought AS (
    SELECT customer_unique_id AS person, CAST(order_purchase_timestamp AS DATE) AS day,
           ROW_NUMBER() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp) AS n
    FROM (SELECT DISTINCT * FROM raw_orders) JOIN (SELECT DISTINCT * FROM raw_customers) USING (customer_id)
), people AS (
    SELECT a.day AS first, b.day IS NOT NULL AS back,
           COALESCE(b.day, (SELECT CAST(MAX(order_purchase_timestamp) AS DATE) FROM raw_orders)) - a.day AS days
    FROM bought a LEFT JOIN bought b ON a.person = b.person AND b.n = 2 WHERE a.n = 1
), steps AS (
    SELECT d.days, (SELECT COUNT(*) FROM people p WHERE p.days >= d.days) AS at_risk, COUNT(*) AS returned
    FROM people d WHERE back GROUP BY d.days
)
SELECT CAST(s.days AS INTEGER) AS days, s.at_risk, s.returned, 1 - PRODUCT(1 - e.returned / e.at_risk) AS returned_share
FROM steps s JOIN steps e ON e.days <= s.days GROUP BY ALL ORDER BY 1
"""

# Buyers are exact here; the job's are approximate.
REVENUE_CUBE_SQL = """
WITH items AS (
    SELECT upper(c.customer_state) AS state, COALESCE(t.product_category_name_english, p.product_category_name) AS category,
           CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month, i.price, c.customer_unique_id
    FROM (SELECT DISTINCT * FROM raw_order_items WHERE order_id IS NOT NULL) i JOIN (SELECT DISTINCT * FROM raw_orders) o USING (order_id)
    LEFT JOIN raw_products p USING (product_id) LEFT JOIN raw_product_category_translation t USING (product_category_name)
    LEFT JOIN (SELECT DISTINCT * FROM raw_customers) c USING (customer_id)
)
SELECT CASE GROUPING(state, category, order_month) WHEN 7 THEN 'all' WHEN 3 THEN 'state' WHEN 5 THEN 'category' WHEN 6 THEN 'month'
           WHEN 1 THEN 'state,category' WHEN 2 THEN 'state,month' WHEN 4 THEN 'category,month' ELSE 'state,category,month' END AS grouped_by,
       state, category, order_month, COUNT(*) AS items, COALESCE(SUM(CAST(round(price * 100) AS BIGINT)), 0) / 100.0 AS revenue,
       COUNT(DISTINCT customer_unique_id) AS buyers
FROM items GROUP BY CUBE (state, category, order_month)
"""

STREAM_HANDOVER_ALERTS_SQL = """
SELECT DISTINCT customer_id, o.order_id, order_delivered_carrier_date AS handed_over_at
FROM raw_orders o JOIN raw_order_items i ON i.order_id = o.order_id
WHERE COALESCE(lower(trim(order_status)), '') NOT IN ('canceled', 'unavailable')
  AND shipping_limit_date < (SELECT MAX(order_purchase_timestamp) FROM raw_orders)
  AND (order_delivered_carrier_date IS NULL OR order_delivered_carrier_date > shipping_limit_date)
"""
