SELECT 'fact_orders' AS table_name, order_id AS row_id, order_date AS partition_date, customer_id,
    product_id, order_status AS kind, amount
FROM ${fact_orders}
UNION ALL
SELECT 'fact_clickstream', event_id, event_date, customer_id, product_id, event_type, NULL
FROM ${fact_clickstream}
