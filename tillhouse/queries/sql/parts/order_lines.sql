SELECT *,
    record ->> 'order_id' AS order_id,
    coalesce(record ->> 'customer_id', record ->> 'cust_id') AS customer_id,
    record ->> 'product_id' AS product_id,
    record ->> 'order_date' AS order_date,
    CASE WHEN json_type(record, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (record ->> 'amount')::DOUBLE END AS amount,
    record ->> 'order_status' AS order_status,
    record_time AS updated_at
FROM ${landed_lines}
WHERE source_name = 'orders'
