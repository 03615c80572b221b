SELECT coalesce(max(last_watermark::TIMESTAMP), TIMESTAMP '1970-01-01')
FROM ingestion_watermarks
WHERE source_name = 'orders'
