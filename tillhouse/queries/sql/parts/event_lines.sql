SELECT *,
    record ->> 'event_id' AS event_id,
    record ->> 'customer_id' AS customer_id,
    record ->> 'event_type' AS event_type,
    record ->> 'product_id' AS product_id,
    record_time AS event_timestamp
FROM ${landed_lines}
WHERE source_name = 'clickstream'
