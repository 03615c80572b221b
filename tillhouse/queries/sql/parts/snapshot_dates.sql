SELECT snapshot_date,
    lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date,
    row_number() OVER (ORDER BY snapshot_date) AS number
FROM (SELECT DISTINCT snapshot_date FROM product_snapshots)
