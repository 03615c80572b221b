SELECT * REPLACE (
    timezone('UTC', event_timestamp) AS event_timestamp,
    timezone('UTC', ingestion_timestamp) AS ingestion_timestamp)
FROM bronze_clickstream
