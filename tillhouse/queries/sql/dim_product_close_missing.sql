WITH runs AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY product_id, product_name, category ORDER BY snapshot_date) AS run
    FROM ${listed_products}
    JOIN ${snapshot_dates} USING (snapshot_date))
SELECT product_id, product_name, category, min(snapshot_date) AS effective_start_date,
    last(next_date ORDER BY snapshot_date) AS effective_end_date,
    effective_end_date IS NULL AS is_current
FROM runs
GROUP BY product_id, product_name, category, run
