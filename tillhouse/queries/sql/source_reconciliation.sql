SELECT coalesce(e.order_id, s.order_id) AS order_id,
    CASE
        WHEN s.order_id IS NULL THEN 'missing_in_silver'
        WHEN e.order_id IS NULL THEN 'deleted_in_source'
        WHEN e.updated_at > coalesce(s.updated_at, TIMESTAMP '-infinity') THEN 'source_newer'
        WHEN s.updated_at > coalesce(e.updated_at, TIMESTAMP '-infinity') THEN 'silver_newer'
        ELSE 'silent_edit'
    END AS finding,
    e.updated_at AS source_updated_at, s.updated_at AS silver_updated_at
FROM ${dated_orders order_rows=source_order_rows} AS e
FULL JOIN ${silver_orders} AS s ON s.order_id = e.order_id
WHERE e IS DISTINCT FROM s
