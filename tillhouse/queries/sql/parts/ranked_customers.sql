SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC, name DESC NULLS LAST,
        email DESC NULLS LAST, phone DESC NULLS LAST, region DESC NULLS LAST,
        customer_segment DESC NULLS LAST) AS place
FROM ${customer_rows}
WHERE customer_id IS NOT NULL
