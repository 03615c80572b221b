SELECT category, month, sum(amount) AS total_revenue, count(DISTINCT order_id) AS order_count
FROM ${categorised_orders}
GROUP BY ALL
