WITH gaps AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (
        PARTITION BY customer_id ORDER BY event_timestamp) AS gap
    FROM ${event_rows}
    WHERE event_id IS NOT NULL AND customer_id IS NOT NULL AND event_timestamp IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (
        PARTITION BY customer_id ORDER BY event_timestamp) AS visit
    FROM gaps)
SELECT customer_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
    count(DISTINCT event_id) AS event_count, count(DISTINCT product_id) AS product_count,
    count(*) FILTER (event_type = 'add_to_cart') > 0 AS has_cart,
    count(*) FILTER (event_type = 'checkout') > 0 AS has_checkout
FROM numbered
GROUP BY customer_id, visit
