SELECT order_id, customer_id, product_id, order_date, amount, order_status, updated_at
FROM ${dated_orders order_rows=latest_raw_orders}
