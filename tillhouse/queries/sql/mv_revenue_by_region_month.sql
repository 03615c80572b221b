SELECT region, date_trunc('month', order_date)::TIMESTAMP AS month, sum(amount) AS total_revenue,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS unique_customers
FROM ${fact_orders}
GROUP BY ALL
