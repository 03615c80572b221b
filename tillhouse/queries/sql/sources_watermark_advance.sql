WITH changes AS (
    SELECT 'orders' AS source_name, timezone('UTC', updated_at) AS changed_at FROM erp_orders
    UNION ALL SELECT 'customers', timezone('UTC', updated_at) FROM customer_feed
    UNION ALL SELECT 'payments', timezone('UTC', updated_at) FROM payment_feed),
marks AS (
    SELECT source_name, coalesce(last_watermark::TIMESTAMP, TIMESTAMP '1970-01-01') AS mark
    FROM (VALUES ('orders'), ('customers'), ('payments')) AS sources (source_name)
    FULL JOIN ingestion_watermarks USING (source_name))
SELECT marks.source_name, mark AS previous_watermark,
    coalesce(max(changed_at), mark) AS last_watermark, count(changed_at) AS rows_extracted
FROM marks
LEFT JOIN changes ON changes.source_name = marks.source_name AND changed_at > mark
GROUP BY marks.source_name, mark
