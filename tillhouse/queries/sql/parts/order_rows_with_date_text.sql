SELECT *, order_date AS date_text FROM ${order_rows}
