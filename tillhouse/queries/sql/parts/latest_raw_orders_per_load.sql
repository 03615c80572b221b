SELECT * FROM ${raw_ranked_orders}
QUALIFY place = min(place) OVER (PARTITION BY order_id, ingestion_timestamp)
