SELECT after.*,
    CASE
        WHEN before.order_id IS NULL THEN 'inserted'
        WHEN before IS DISTINCT FROM after THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM ${fact_orders order_rows=order_rows_after_run} AS after
LEFT JOIN ${fact_orders} AS before ON before.order_id = after.order_id
