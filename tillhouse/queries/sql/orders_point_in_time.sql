SELECT o.order_id, o.order_date, o.amount,
    p.product_name, p.category, p.effective_start_date AS product_version_start,
    c.region, c.customer_segment, c.effective_start_date AS customer_version_start
FROM ${silver_orders} AS o
ASOF LEFT JOIN ${dim_product_history} AS p
    ON o.product_id = p.product_id AND o.order_date >= p.effective_start_date
ASOF LEFT JOIN ${dim_customer_scd2} AS c
    ON o.customer_id = c.customer_id AND o.order_date >= c.effective_start_date
