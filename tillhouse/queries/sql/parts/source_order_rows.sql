SELECT * REPLACE (timezone('UTC', updated_at) AS updated_at) FROM erp_orders
