SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC, customer_id DESC NULLS LAST,
        product_id DESC NULLS LAST, order_date DESC NULLS LAST, amount DESC NULLS LAST,
        order_status DESC NULLS LAST) AS place
FROM ${order_rows}
WHERE order_id IS NOT NULL
