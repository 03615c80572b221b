WITH matched AS (
    SELECT order_id, o.order_status, round(o.amount * 100)::BIGINT AS order_cents,
        coalesce(sum(round(p.amount * 100)::BIGINT), 0)::BIGINT AS paid_cents,
        count(p.payment_id) AS payment_count,
        o.order_id IS NULL AS is_unknown, min(round(p.amount * 100)) < 0 AS has_refund
    FROM ${silver_orders} AS o
    FULL JOIN ${silver_payments} AS p USING (order_id)
    GROUP BY ALL)
SELECT * EXCLUDE (is_unknown, has_refund),
    CASE
        WHEN is_unknown THEN 'unknown_order'
        WHEN payment_count = 0 THEN 'no_payment'
        WHEN order_cents IS NULL THEN 'no_amount'
        WHEN paid_cents = order_cents THEN 'settled'
        WHEN paid_cents = 0 AND has_refund THEN 'refunded'
        WHEN paid_cents < order_cents THEN 'underpaid'
        ELSE 'overpaid'
    END AS outcome
FROM matched
