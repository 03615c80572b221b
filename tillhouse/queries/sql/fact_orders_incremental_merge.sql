SELECT after.*,
    CASE
        WHEN before.order_id IS NULL THEN 'inserted'
        WHEN before.order_date <> after.order_date THEN 'moved'
        WHEN before IS DISTINCT FROM after THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM ${fact_orders} AS after
LEFT JOIN ${fact_orders order_rows=early_order_rows customer_rows=early_customer_rows} AS before
    ON before.order_id = after.order_id
