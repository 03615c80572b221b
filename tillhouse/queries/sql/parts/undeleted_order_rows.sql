SELECT * FROM ${order_rows} WHERE order_id IN (SELECT order_id FROM erp_orders)
