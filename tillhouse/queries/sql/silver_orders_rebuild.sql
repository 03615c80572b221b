WITH before AS (SELECT * FROM ${silver_orders order_rows=capped_order_rows}),
after AS (SELECT * FROM ${silver_orders order_rows=complete_order_rows})
SELECT coalesce(before.order_id, after.order_id) AS order_id,
    CASE
        WHEN before.order_id IS NULL THEN 'added'
        WHEN after.order_id IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_type,
    before.customer_id AS old_customer_id, before.product_id AS old_product_id,
    before.order_date AS old_order_date, before.amount AS old_amount,
    before.order_status AS old_order_status, before.updated_at AS old_updated_at,
    after.customer_id AS new_customer_id, after.product_id AS new_product_id,
    after.order_date AS new_order_date, after.amount AS new_amount,
    after.order_status AS new_order_status, after.updated_at AS new_updated_at
FROM before FULL JOIN after ON before.order_id = after.order_id
WHERE before IS DISTINCT FROM after
