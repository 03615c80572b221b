SELECT date_trunc('hour', event_timestamp) AS hour_start, event_type,
    count(DISTINCT event_id) AS event_count, count(DISTINCT customer_id) AS unique_users
FROM ${event_rows}
WHERE event_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY ALL
