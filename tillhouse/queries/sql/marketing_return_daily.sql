WITH spending AS (
    SELECT spend_date AS report_date, sum(spend) AS spent
    FROM ${fact_marketing_spend} GROUP BY ALL),
orders AS (
    SELECT *, order_date AS report_date,
        order_date = min(order_date) OVER (PARTITION BY customer_id) AS is_first
    FROM ${silver_orders})
SELECT report_date, coalesce(spent, 0) AS spend, coalesce(sum(amount), 0) AS revenue,
    count(order_id) AS order_count, count(DISTINCT customer_id) FILTER (is_first) AS new_customers,
    CASE WHEN spend >= 0.005 THEN revenue / spend END AS revenue_per_spend,
    spend / nullif(new_customers, 0) AS spend_per_new_customer
FROM spending
FULL JOIN orders USING (report_date)
GROUP BY report_date, spent
