WITH openings AS (
    SELECT * FROM ${listed_products}
    QUALIFY [product_name, category] IS DISTINCT FROM
        lag([product_name, category]) OVER (PARTITION BY product_id ORDER BY snapshot_date))
SELECT product_id, product_name, category, snapshot_date AS effective_start_date,
    lead(snapshot_date) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS effective_end_date,
    effective_end_date IS NULL AS is_current
FROM openings
