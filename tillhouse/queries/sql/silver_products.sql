SELECT product_id, product_name, category, timezone('UTC', updated_at) AS updated_at, snapshot_date,
    snapshot_date = (SELECT max(snapshot_date) FROM product_snapshots) AS is_listed
FROM product_snapshots
WHERE product_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id
    ORDER BY snapshot_date DESC, updated_at DESC NULLS LAST, product_name DESC NULLS LAST,
        category DESC NULLS LAST)
