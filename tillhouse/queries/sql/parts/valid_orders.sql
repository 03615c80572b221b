SELECT * FROM ${dated_orders}
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
    AND (amount IS NULL OR amount >= 0)
