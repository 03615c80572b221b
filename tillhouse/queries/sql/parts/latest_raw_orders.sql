SELECT * FROM ${raw_ranked_orders} WHERE place = 1 AND order_date IS NOT NULL
