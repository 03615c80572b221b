SELECT * REPLACE (
    timezone('UTC', updated_at) AS updated_at,
    timezone('UTC', ingestion_timestamp) AS ingestion_timestamp)
FROM customer_feed
