WITH sales AS (
    SELECT category, month, product_id,
        sum(coalesce(round(amount * 100)::BIGINT, 0))::BIGINT AS revenue_cents,
        count(*) AS order_count
    FROM ${categorised_orders}
    GROUP BY ALL)
SELECT category, month,
    row_number() OVER (PARTITION BY category, month ORDER BY revenue_cents DESC, product_id)::INT
        AS revenue_rank,
    product_id, revenue_cents, order_count
FROM sales
QUALIFY revenue_rank <= 10
