WITH before AS ${dim_product_history snapshot_rows=punctual_snapshot_rows},
after AS ${dim_product_history}
SELECT *, TRUE AS revised FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
UNION ALL
SELECT *, FALSE FROM (SELECT * FROM after INTERSECT SELECT * FROM before)
