WITH orders AS ${silver_orders}, events AS ${fact_clickstream},
orphans (relation, missing_id) AS (
    SELECT 'order_customer', customer_id FROM orders ANTI JOIN customer_feed USING (customer_id)
    UNION ALL
    SELECT 'order_product', product_id FROM orders ANTI JOIN product_snapshots USING (product_id)
    UNION ALL
    SELECT 'event_customer', customer_id FROM events ANTI JOIN customer_feed USING (customer_id)
    UNION ALL
    SELECT 'event_product', product_id FROM events ANTI JOIN product_snapshots USING (product_id)
    UNION ALL
    SELECT 'payment_order', order_id FROM ${silver_payments} ANTI JOIN orders USING (order_id))
SELECT relation, missing_id, count(*) AS row_count
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
