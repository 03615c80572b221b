SELECT * FROM ${order_rows} WHERE amount IS NULL OR amount <= 500
