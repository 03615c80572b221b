SELECT * FROM ${dated_orders order_rows=latest_raw_orders_per_load} WHERE order_date IS NOT NULL
