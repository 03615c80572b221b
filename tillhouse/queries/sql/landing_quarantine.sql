WITH lines AS (SELECT * FROM ${order_lines} UNION ALL BY NAME SELECT * FROM ${event_lines})
SELECT source_name, file_path, line_no,
    CASE
        WHEN record IS NULL THEN 'not_json_object'
        WHEN coalesce(order_id, event_id) IS NULL THEN 'missing_key'
        WHEN time_text IS NOT NULL AND record_time IS NULL THEN 'bad_timestamp'
        WHEN source_name = 'orders' AND (record ->> 'amount') IS NOT NULL AND amount IS NULL
            THEN 'bad_amount'
    END AS reason,
    raw_line
FROM lines
WHERE reason IS NOT NULL
