SELECT o.month, o.category AS category_then, d.category AS category_now,
    sum(o.amount) AS moved_revenue, count(*) AS order_count,
    count(DISTINCT o.product_id) AS product_count
FROM ${categorised_orders} AS o
JOIN ${dim_product_history} AS d ON d.product_id = o.product_id AND d.is_current
WHERE o.category IS DISTINCT FROM d.category
GROUP BY ALL
