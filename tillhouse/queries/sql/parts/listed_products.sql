SELECT product_id, product_name, category, snapshot_date
FROM ${snapshot_rows}
WHERE product_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id, snapshot_date
    ORDER BY updated_at DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST)
