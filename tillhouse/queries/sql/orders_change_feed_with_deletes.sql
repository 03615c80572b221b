SELECT * FROM ${orders_change_feed}
UNION ALL BY NAME
SELECT *, 'delete' AS change_type,
    (SELECT max(ingestion_timestamp) + INTERVAL 1 MICROSECOND FROM ${valid_orders})
        AS commit_timestamp
FROM ${silver_orders}
ANTI JOIN erp_orders USING (order_id)
