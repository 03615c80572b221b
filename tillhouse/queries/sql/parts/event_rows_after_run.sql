SELECT * FROM ${event_rows}
UNION ALL BY NAME
SELECT *, TIMESTAMP 'infinity' AS ingestion_timestamp FROM ${clickstream_stream_ingest}
