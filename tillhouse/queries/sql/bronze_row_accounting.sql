SELECT ingestion_timestamp, bronze_rows, bronze_rows - count(place) AS rejected_rows,
    count(*) FILTER (place > 1) AS superseded_rows, count(*) FILTER (place = 1) AS silver_rows,
    coalesce(sum(amount) FILTER (place = 1), 0) AS silver_amount
FROM (SELECT ingestion_timestamp, count(*) AS bronze_rows FROM ${order_rows} GROUP BY ALL)
LEFT JOIN ${ranked_orders} USING (ingestion_timestamp)
GROUP BY ingestion_timestamp, bronze_rows
