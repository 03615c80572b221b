SELECT e.event_id, e.customer_id, e.product_id, e.event_timestamp, o.order_id,
    min(o.updated_at) AS ordered_at
FROM ${event_rows} AS e
LEFT JOIN (SELECT * FROM ${order_rows} WHERE order_id IS NOT NULL AND order_status = 'pending') AS o
    ON o.customer_id = e.customer_id AND o.product_id = e.product_id
    AND o.updated_at BETWEEN e.event_timestamp AND e.event_timestamp + INTERVAL 30 MINUTE
WHERE e.event_type = 'checkout' AND e.event_id IS NOT NULL AND e.customer_id IS NOT NULL
    AND e.product_id IS NOT NULL AND e.event_timestamp IS NOT NULL
GROUP BY ALL
