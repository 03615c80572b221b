SELECT * FROM ${order_rows} WHERE product_id IS NOT NULL AND order_status IS NOT NULL
