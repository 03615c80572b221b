SELECT event_id, customer_id, event_type, product_id, event_timestamp, file_path AS source_file_path
FROM ${event_lines}
