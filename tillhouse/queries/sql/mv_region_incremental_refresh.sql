WITH changed AS (
    SELECT region, date_trunc('month', order_date)::TIMESTAMP AS month
    FROM (
        SELECT * FROM ${fact_orders}
        UNION ALL
        SELECT * FROM ${fact_orders order_rows=early_order_rows customer_rows=early_customer_rows})
    GROUP BY region, month, order_id, customer_id, amount
    HAVING count(*) = 1)
SELECT *, EXISTS (
    SELECT 1 FROM changed AS c WHERE c.region IS NOT DISTINCT FROM v.region AND c.month = v.month
) AS touched
FROM ${mv_revenue_by_region_month} AS v
