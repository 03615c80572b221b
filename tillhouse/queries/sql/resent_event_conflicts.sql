SELECT event_id,
    concat_ws(',',
        if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
        if(count(DISTINCT [event_type]) > 1, 'event_type', NULL),
        if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
        if(count(DISTINCT [event_timestamp]) > 1, 'event_timestamp', NULL)) AS differing_fields,
    count(*) AS deliveries,
    min(ingestion_timestamp) AS first_loaded, max(ingestion_timestamp) AS last_loaded
FROM ${event_rows}
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING differing_fields <> ''
