WITH orders AS ${silver_orders}, events AS ${fact_clickstream}
SELECT c.customer_id, c.region, c.customer_segment,
    substring(c.email, 1, 2) || '***@masked.com' AS masked_email, buying.*, browsing.*,
    (
        SELECT product_id FROM events AS e
        WHERE e.customer_id = c.customer_id AND event_type = 'page_view' AND product_id IS NOT NULL
        GROUP BY product_id
        ORDER BY count(*) DESC, product_id
        LIMIT 1
    ) AS top_product_id
FROM ${silver_customers} AS c,
LATERAL (
    SELECT count(*) AS order_count, coalesce(sum(amount), 0) AS total_revenue,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM orders AS o
    WHERE o.customer_id = c.customer_id) AS buying,
LATERAL (
    SELECT count(*) AS event_count, count(DISTINCT event_date) AS active_days,
        max(event_timestamp) AS last_seen
    FROM events AS e
    WHERE e.customer_id = c.customer_id) AS browsing
