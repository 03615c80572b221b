WITH days AS (
    SELECT region, order_date, count(*) AS order_count, coalesce(sum(amount), 0) AS revenue
    FROM ${fact_orders}
    GROUP BY ALL)
SELECT d.region, d.order_date, d.order_count, d.revenue,
    sum(e.revenue) FILTER (e.order_date > d.order_date - 7) AS revenue_7d,
    sum(e.revenue) FILTER (e.order_date >= date_trunc('month', d.order_date))
        AS revenue_month_to_date,
    coalesce(sum(e.revenue) FILTER (e.order_date = d.order_date - 7), 0) AS revenue_week_earlier
FROM days AS d
JOIN days AS e ON e.region IS NOT DISTINCT FROM d.region AND e.order_date <= d.order_date
GROUP BY d.region, d.order_date, d.order_count, d.revenue
