WITH loaded (table_name, loaded_at) AS (
    SELECT 'bronze_orders', ingestion_timestamp FROM bronze_orders
    UNION ALL SELECT 'bronze_clickstream', ingestion_timestamp FROM bronze_clickstream
    UNION ALL SELECT 'customer_feed', ingestion_timestamp FROM customer_feed
    UNION ALL SELECT 'payment_feed', ingestion_timestamp FROM payment_feed),
dated AS (SELECT *, timezone('UTC', loaded_at)::DATE AS load_date FROM loaded),
calendar AS (
    SELECT table_name,
        unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM dated
    GROUP BY table_name),
days AS (
    SELECT table_name, load_date, count(DISTINCT loaded_at) AS load_count,
        count(loaded_at) AS row_count
    FROM calendar LEFT JOIN dated USING (table_name, load_date)
    GROUP BY ALL),
compared AS (
    SELECT *, (
        SELECT median(earlier.row_count) FROM days AS earlier
        WHERE earlier.table_name = days.table_name
            AND days.load_date - earlier.load_date IN (7, 14, 21, 28)) AS usual_rows
    FROM days)
SELECT *,
    CASE
        WHEN load_count = 0 THEN 'no_load'
        WHEN row_count < usual_rows / 2 THEN 'low_volume'
        WHEN row_count > usual_rows * 2 THEN 'high_volume'
    END AS finding
FROM compared
