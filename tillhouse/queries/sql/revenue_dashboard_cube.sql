WITH orders AS (
    SELECT f.*, c.category, date_trunc('month', f.order_date)::TIMESTAMP AS month
    FROM ${fact_orders} AS f
    LEFT JOIN ${categorised_orders} AS c USING (order_id))
SELECT grouping(category, region, month)::INT AS rolled_up, category, region, month,
    sum(amount) AS total_revenue, count(*) AS order_count,
    count(DISTINCT customer_id) AS unique_customers
FROM orders
GROUP BY CUBE (category, region, month)
HAVING count(*) > 0
