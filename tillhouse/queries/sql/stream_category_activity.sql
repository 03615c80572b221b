SELECT e.event_timestamp::DATE AS event_date, d.category, e.event_type,
    count(DISTINCT e.event_id) AS event_count
FROM ${event_rows} AS e
ASOF LEFT JOIN ${dim_product_history} AS d
    ON e.product_id = d.product_id AND e.event_timestamp::DATE >= d.effective_start_date
WHERE e.event_id IS NOT NULL AND e.product_id IS NOT NULL AND e.event_timestamp IS NOT NULL
GROUP BY ALL
