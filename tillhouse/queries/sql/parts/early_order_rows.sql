SELECT * FROM ${order_rows} WHERE ingestion_timestamp < TIMESTAMP '2026-06-24'
