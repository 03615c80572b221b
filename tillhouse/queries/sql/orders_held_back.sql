WITH rejected AS (
    SELECT order_id, failed_rules, updated_at, source_file_path, ingestion_timestamp
    FROM ${dq_split}
    WHERE NOT accepted AND order_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC, failed_rules DESC,
            source_file_path DESC))
SELECT r.*, s.updated_at AS silver_updated_at,
    CASE WHEN s.order_id IS NULL THEN 'missing_in_silver' ELSE 'outdated_in_silver' END AS finding
FROM rejected AS r
LEFT JOIN ${silver_orders} AS s ON s.order_id = r.order_id
WHERE s.order_id IS NULL OR r.updated_at > s.updated_at
    OR (r.updated_at IS NOT NULL AND s.updated_at IS NULL)
