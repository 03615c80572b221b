WITH past AS (
    SELECT * FROM ${ranked_orders}
    WHERE ingestion_timestamp < TIMESTAMP '2026-04-01'
    QUALIFY place = min(place) OVER (PARTITION BY order_id))
SELECT p.* EXCLUDE (place),
    (p.customer_id, p.product_id, p.order_date, p.amount, p.order_status, p.updated_at)
    IS DISTINCT FROM
    (s.customer_id, s.product_id, s.order_date, s.amount, s.order_status, s.updated_at)
    AS changed_since
FROM past AS p
JOIN ${silver_orders} AS s USING (order_id)
