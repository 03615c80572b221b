SELECT * FROM product_snapshots WHERE snapshot_date <> DATE '2026-04-13'
