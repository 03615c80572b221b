SELECT * FROM ${event_rows}
UNION ALL
SELECT event_id, customer_id, event_type, product_id, event_timestamp, file_path, landed_at
FROM ${event_lines}
