SELECT event_date, event_type, count(DISTINCT customer_id) AS unique_users, count(*) AS event_count
FROM ${fact_clickstream}
GROUP BY ALL
