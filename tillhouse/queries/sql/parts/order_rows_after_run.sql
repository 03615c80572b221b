SELECT * FROM ${order_rows}
UNION ALL BY NAME
SELECT *, TIMESTAMP 'infinity' AS ingestion_timestamp FROM ${bronze_orders_load}
UNION ALL BY NAME
SELECT * EXCLUDE (new_watermark), TIMESTAMP 'infinity' AS ingestion_timestamp
FROM ${orders_incremental_extract}
