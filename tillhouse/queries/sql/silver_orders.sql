SELECT order_id, customer_id, product_id, order_date, amount, order_status, updated_at
FROM ${ranked_orders}
WHERE place = 1
