SELECT 'customers' AS source_name, after.customer_id AS record_id, after.name, after.email,
    after.phone, after.region, after.customer_segment, NULL AS order_id, NULL AS amount,
    NULL AS method, after.updated_at,
    (SELECT count(*) FROM customer_feed WHERE customer_id = after.customer_id) AS bronze_rows,
    CASE
        WHEN before.customer_id IS NULL THEN 'inserted'
        WHEN before IS DISTINCT FROM after THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM ${silver_customers} AS after
LEFT JOIN ${silver_customers customer_rows=halfway_customer_rows} AS before
    ON before.customer_id = after.customer_id
UNION ALL
SELECT 'payments', after.payment_id, NULL, NULL, NULL, NULL, NULL, after.order_id, after.amount,
    after.method, after.updated_at,
    (SELECT count(*) FROM payment_feed WHERE payment_id = after.payment_id),
    CASE
        WHEN before.payment_id IS NULL THEN 'inserted'
        WHEN before IS DISTINCT FROM after THEN 'updated'
        ELSE 'unchanged'
    END
FROM ${silver_payments} AS after
LEFT JOIN ${silver_payments payment_rows=halfway_payment_rows} AS before
    ON before.payment_id = after.payment_id
