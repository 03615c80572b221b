WITH ranked AS MATERIALIZED (
    SELECT *, date_trunc('month', order_date)::TIMESTAMP AS month FROM ${ranked_orders}),
closing AS (
    SELECT r.* FROM (SELECT DISTINCT month FROM ranked) AS m
    JOIN ranked AS r ON r.ingestion_timestamp < m.month + INTERVAL 1 MONTH + INTERVAL 1 DAY
    QUALIFY r.place = min(r.place) OVER (PARTITION BY m.month, r.order_id) AND r.month = m.month)
SELECT month, count(c.place) AS closing_orders, count(f.place) AS final_orders,
    coalesce(sum(c.amount), 0) AS closing_revenue, coalesce(sum(f.amount), 0) AS final_revenue,
    count(*) FILTER (c.place IS NULL) AS added_orders,
    count(*) FILTER (f.place IS NULL) AS removed_orders,
    count(c.place + f.place) FILTER (c.amount IS DISTINCT FROM f.amount) AS repriced_orders
FROM closing AS c
FULL JOIN (SELECT * FROM ranked WHERE place = 1) AS f USING (month, order_id)
GROUP BY month
