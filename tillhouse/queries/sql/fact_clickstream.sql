SELECT event_id, customer_id, event_type, product_id, event_timestamp,
    event_timestamp::DATE AS event_date
FROM ${event_rows}
WHERE event_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_timestamp DESC NULLS LAST, ingestion_timestamp DESC,
        customer_id DESC NULLS LAST, event_type DESC NULLS LAST, product_id DESC NULLS LAST)
