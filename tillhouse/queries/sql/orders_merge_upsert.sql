WITH target AS ${silver_orders}, batch AS ${valid_orders order_rows=source_order_rows}
SELECT *, 'update' AS merge_action FROM batch SEMI JOIN target USING (order_id)
UNION ALL SELECT *, 'insert' FROM batch ANTI JOIN target USING (order_id)
UNION ALL SELECT *, 'keep' FROM target ANTI JOIN batch USING (order_id)
