SELECT payment_id, order_id, amount, method, updated_at
FROM ${payment_rows}
WHERE payment_id IS NOT NULL AND order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY payment_id
    ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC, order_id DESC,
        amount DESC NULLS LAST, method DESC NULLS LAST)
