WITH events AS (
    SELECT * FROM ${fact_clickstream}
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT event_id, customer_id, product_id, event_timestamp AS added_at,
    (
        SELECT min(c.event_timestamp) FROM events AS c
        WHERE c.customer_id = a.customer_id AND c.product_id = a.product_id
            AND c.event_type = 'checkout'
            AND c.event_timestamp > a.event_timestamp + INTERVAL 24 HOUR
    ) AS later_checkout_at
FROM events AS a
WHERE event_type = 'add_to_cart' AND NOT EXISTS (
    SELECT 1 FROM events AS r
    WHERE r.customer_id = a.customer_id AND r.product_id = a.product_id
        AND r.event_type IN ('checkout', 'remove_from_cart')
        AND r.event_timestamp BETWEEN a.event_timestamp AND a.event_timestamp + INTERVAL 24 HOUR)
