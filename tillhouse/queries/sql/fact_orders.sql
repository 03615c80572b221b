SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.amount, o.order_status, c.region
FROM ${silver_orders} AS o
LEFT JOIN ${silver_customers} AS c USING (customer_id)
