SELECT o.*, d.category, date_trunc('month', o.order_date)::TIMESTAMP AS month
FROM ${silver_orders} AS o
JOIN ${dim_product_history} AS d
    ON d.product_id = o.product_id AND d.effective_start_date <= o.order_date
    AND o.order_date < coalesce(d.effective_end_date, DATE 'infinity')
