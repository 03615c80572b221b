SELECT * FROM product_snapshots
