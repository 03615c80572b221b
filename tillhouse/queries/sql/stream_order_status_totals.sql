SELECT order_date, order_status, count(*) AS order_count,
    sum(coalesce(round(amount * 100)::BIGINT, 0))::BIGINT AS amount_cents
FROM ${silver_orders}
GROUP BY ALL
