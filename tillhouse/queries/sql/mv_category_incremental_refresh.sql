WITH changed AS (
    SELECT category, month
    FROM (
        SELECT * FROM ${categorised_orders}
        UNION ALL
        SELECT *
        FROM ${categorised_orders order_rows=early_order_rows snapshot_rows=early_snapshot_rows})
    GROUP BY category, month, order_id, amount
    HAVING count(*) = 1)
SELECT *, EXISTS (
    SELECT 1 FROM changed AS c
    WHERE c.category IS NOT DISTINCT FROM v.category AND c.month = v.month
) AS touched
FROM ${mv_revenue_by_category_month} AS v
