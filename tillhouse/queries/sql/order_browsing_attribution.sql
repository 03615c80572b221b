WITH placed AS (
    SELECT order_id, min(updated_at) AS placed_at FROM ${valid_orders} GROUP BY ALL),
pairs AS (
    SELECT o.order_id, o.customer_id, o.product_id, placed_at, event_id, event_type,
        event_timestamp, event_type = 'page_view' AND e.product_id = o.product_id AS is_view
    FROM ${silver_orders} AS o
    JOIN placed USING (order_id)
    LEFT JOIN ${fact_clickstream} AS e ON e.customer_id = o.customer_id
        AND event_timestamp BETWEEN placed_at - INTERVAL 168 HOURS AND placed_at)
SELECT order_id, customer_id, product_id, placed_at,
    count(event_id) OVER own AS event_count,
    count(*) FILTER (is_view) OVER own AS product_views,
    min(event_timestamp) FILTER (is_view) OVER own AS first_view_at,
    event_id AS last_event_id, event_type AS last_event_type, event_timestamp AS last_event_at
FROM pairs
WINDOW own AS (PARTITION BY order_id)
QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY event_timestamp DESC, event_id DESC)
