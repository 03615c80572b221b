WITH days AS (
    SELECT *, updated_at::DATE AS day FROM ${ranked_customers}
    WHERE updated_at IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY customer_id, day)),
openings AS (
    SELECT * FROM days
    QUALIFY [region, customer_segment] IS DISTINCT FROM
        lag([region, customer_segment]) OVER (PARTITION BY customer_id ORDER BY day))
SELECT customer_id, name, region, customer_segment, day AS effective_start_date,
    lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS effective_end_date,
    effective_end_date IS NULL AS is_current
FROM openings
