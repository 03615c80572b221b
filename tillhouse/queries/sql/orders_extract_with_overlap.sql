SELECT *, updated_at <= ${orders_watermark} AS recovered
FROM ${source_order_rows}
ANTI JOIN ${order_rows} USING (order_id, updated_at)
ANTI JOIN ${bronze_orders_load} USING (order_id, updated_at)
WHERE updated_at >= ${orders_watermark} - INTERVAL 2 HOUR
