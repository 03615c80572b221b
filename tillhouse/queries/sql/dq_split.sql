WITH checked AS (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
        CASE WHEN order_id IS NULL THEN 'null_order_id' END,
        CASE WHEN order_date IS NULL THEN 'null_order_date' END,
        CASE WHEN amount < 0 THEN 'min_amount' END), '') AS failed_rules
    FROM ${dated_orders order_rows=order_rows_with_date_text})
SELECT order_id, customer_id, product_id, date_text AS order_date, amount, order_status, updated_at,
    source_file_path, ingestion_timestamp, failed_rules IS NULL AS accepted, failed_rules
FROM checked
