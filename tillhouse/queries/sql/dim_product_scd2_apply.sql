WITH newest AS (
    SELECT * FROM ${listed_products}
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_snapshots)),
closed AS (
    SELECT d.* REPLACE (
        coalesce(n.snapshot_date, d.effective_end_date) AS effective_end_date,
        d.is_current AND n.product_id IS NULL AS is_current)
    FROM stored_dim_product AS d
    LEFT JOIN newest AS n
        ON n.product_id = d.product_id AND d.is_current
        AND [n.product_name, n.category] IS DISTINCT FROM [d.product_name, d.category])
SELECT * FROM closed
UNION ALL
SELECT *, NULL, TRUE FROM newest
WHERE product_id NOT IN (SELECT product_id FROM closed WHERE is_current)
