SELECT order_id, customer_id, product_id, order_date, amount, order_status, updated_at,
    file_path AS source_file_path
FROM ${order_lines}
