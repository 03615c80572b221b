WITH orders AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::TIMESTAMP
        AS cohort_month
    FROM ${silver_orders}),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    coalesce(sum(amount), 0) AS revenue
FROM orders
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
