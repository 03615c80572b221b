SELECT customer_segment, region, date_trunc('month', order_date)::TIMESTAMP AS month,
    sum(amount) AS total_revenue, count(*) AS order_count,
    count(DISTINCT o.customer_id) AS unique_customers
FROM ${silver_orders} AS o
ASOF JOIN ${dim_customer_scd2} AS c
    ON o.customer_id = c.customer_id AND o.order_date >= c.effective_start_date
GROUP BY ALL
