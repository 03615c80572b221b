WITH payments AS (
    SELECT order_id, round(amount * 100)::BIGINT AS cents,
        row_number() OVER (PARTITION BY order_id, round(amount * 100)) AS nth
    FROM ${silver_payments}),
judged AS (
    SELECT *, cents > 0 AND nth > 1 + (
        SELECT count(*) FROM payments AS refund
        WHERE refund.order_id = charge.order_id AND refund.cents = -charge.cents) AS is_repeat
    FROM payments AS charge)
SELECT order_id, o.customer_id, round(o.amount * 100)::BIGINT AS order_cents,
    sum(cents)::BIGINT AS paid_cents, count(*) FILTER (is_repeat) AS repeated_charges,
    least(sum(cents) FILTER (is_repeat), paid_cents - coalesce(order_cents, 0))::BIGINT
        AS refund_due_cents
FROM judged
LEFT JOIN ${silver_orders} AS o USING (order_id)
GROUP BY order_id, o.customer_id, o.amount
HAVING repeated_charges > 0 AND refund_due_cents > 0
