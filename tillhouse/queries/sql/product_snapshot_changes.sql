WITH later AS ${listed_products},
earlier AS (
    SELECT product_id, product_name, category, next_date AS snapshot_date
    FROM later JOIN ${snapshot_dates} USING (snapshot_date)
    WHERE next_date IS NOT NULL)
SELECT snapshot_date, product_id,
    CASE
        WHEN earlier.product_id IS NULL THEN 'insert'
        WHEN later.product_id IS NULL THEN 'delete'
        WHEN earlier IS DISTINCT FROM later THEN 'update'
    END AS change_type,
    earlier.product_name AS old_product_name, earlier.category AS old_category,
    later.product_name AS new_product_name, later.category AS new_category
FROM earlier
FULL JOIN later USING (product_id, snapshot_date)
WHERE change_type IS NOT NULL
