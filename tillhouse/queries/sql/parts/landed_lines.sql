WITH lines AS (
    SELECT 'orders' AS source_name, '$.updated_at' AS time_field, * FROM order_landing
    UNION ALL
    SELECT 'clickstream', '$.event_timestamp', * FROM clickstream_landing),
parsed AS (
    SELECT * REPLACE (timezone('UTC', landed_at) AS landed_at),
        CASE WHEN json_type(try_cast(raw_line AS JSON)) = 'OBJECT' THEN raw_line::JSON END AS record
    FROM lines
    WHERE regexp_matches(raw_line, '\S'))
SELECT *, record ->> time_field AS time_text,
    CASE WHEN regexp_full_match(time_text,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
    THEN timezone('UTC', try_cast(time_text AS TIMESTAMPTZ)) END AS record_time
FROM parsed
