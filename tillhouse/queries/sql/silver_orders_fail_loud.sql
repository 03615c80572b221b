WITH failure AS (
    SELECT min(ingestion_timestamp) AS failed_load FROM ${dq_gate_by_load} WHERE NOT passed)
SELECT order_id, customer_id, product_id, order_date, amount, order_status, updated_at,
    (SELECT failed_load FROM failure) AS failed_load
FROM ${cleaned_loads}
WHERE ingestion_timestamp < (SELECT coalesce(failed_load, TIMESTAMP 'infinity') FROM failure)
QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY order_id)
