SELECT * FROM ${customer_rows}
WHERE ingestion_timestamp < TIMESTAMP '2026-06-24'
QUALIFY ingestion_timestamp < max(ingestion_timestamp) OVER ()
    OR updated_at < TIMESTAMP '2026-06-22 12:00:00'
