WITH delivered (table_name, source_file_path, loaded, key, happened) AS (
    SELECT 'bronze_orders', source_file_path, ingestion_timestamp, order_id, updated_at
    FROM ${order_rows}
    UNION ALL
    SELECT 'bronze_clickstream', source_file_path, ingestion_timestamp, event_id, event_timestamp
    FROM ${event_rows})
SELECT table_name, source_file_path, count(*) AS row_count, count(DISTINCT loaded) AS load_count,
    min(loaded) AS first_loaded, max(loaded) AS last_loaded, count(DISTINCT key) AS distinct_keys,
    count(*) - count(key) AS null_key_rows, min(happened) AS oldest_record,
    max(happened) AS newest_record
FROM delivered
GROUP BY ALL
