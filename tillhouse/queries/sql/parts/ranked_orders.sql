-- Among any set of an order's valid rows, the one with the lowest place wins.
SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC, customer_id DESC,
        product_id DESC NULLS LAST, order_date DESC, amount DESC NULLS LAST,
        order_status DESC NULLS LAST, source_file_path DESC) AS place
FROM ${valid_orders}
