SELECT ingestion_timestamp, rows_in, count(order_id) AS rows_cleaned,
    count(order_id) FILTER (customer_id IS NULL) AS null_customer_ids,
    count(order_id) FILTER (amount < 0) AS negative_amounts,
    null_customer_ids = 0 AND negative_amounts = 0 AS passed
FROM (SELECT ingestion_timestamp, count(*) AS rows_in FROM ${order_rows} GROUP BY ALL)
LEFT JOIN ${cleaned_loads} USING (ingestion_timestamp)
GROUP BY ingestion_timestamp, rows_in
