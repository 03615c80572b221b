SELECT principal_name, date_trunc('month', order_date)::TIMESTAMP AS month,
    sum(amount) AS total_revenue, count(*) AS order_count,
    count(DISTINCT customer_id) AS unique_customers
FROM ${visible_orders}
GROUP BY ALL
