WITH longest AS (
    SELECT *, effective_end_date IS NULL OR effective_end_date > effective_start_date AS covers
    FROM stored_dim_product
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id, effective_start_date
        ORDER BY effective_end_date DESC NULLS FIRST, is_current DESC,
            product_name DESC NULLS LAST, category DESC NULLS LAST)),
openings AS (
    SELECT * FROM longest
    WHERE covers OR product_id NOT IN (SELECT product_id FROM longest WHERE covers)
    QUALIFY [product_name, category] IS DISTINCT FROM
        lag([product_name, category]) OVER (PARTITION BY product_id ORDER BY effective_start_date))
SELECT product_id, product_name, category, effective_start_date,
    lead(effective_start_date) OVER later AS effective_end_date,
    lead(effective_start_date) OVER later IS NULL AS is_current
FROM openings
WINDOW later AS (PARTITION BY product_id ORDER BY effective_start_date)
