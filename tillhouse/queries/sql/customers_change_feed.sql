SELECT after.customer_id,
    CASE WHEN before.customer_id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    concat_ws(',',
        CASE WHEN before.name IS DISTINCT FROM after.name THEN 'name' END,
        CASE WHEN before.email IS DISTINCT FROM after.email THEN 'email' END,
        CASE WHEN before.phone IS DISTINCT FROM after.phone THEN 'phone' END,
        CASE WHEN before.region IS DISTINCT FROM after.region THEN 'region' END,
        CASE
            WHEN before.customer_segment IS DISTINCT FROM after.customer_segment
            THEN 'customer_segment'
        END,
        CASE WHEN before.updated_at IS DISTINCT FROM after.updated_at THEN 'updated_at' END
    ) AS changed_columns,
    before.region AS old_region, after.region AS new_region,
    before.customer_segment AS old_customer_segment, after.customer_segment AS new_customer_segment
FROM ${silver_customers} AS after
LEFT JOIN ${silver_customers customer_rows=early_customer_rows} AS before
    ON before.customer_id = after.customer_id
WHERE before IS DISTINCT FROM after
