SELECT category, date_trunc('month', order_date)::TIMESTAMP AS month, sum(amount) AS total_revenue,
    count(DISTINCT order_id) AS order_count,
    count(*) FILTER (order_date = effective_end_date) AS closing_day_orders
FROM ${silver_orders}
JOIN ${dim_product_history} USING (product_id)
WHERE order_date BETWEEN effective_start_date AND coalesce(effective_end_date, DATE '2026-07-22')
GROUP BY ALL
