SELECT line.file_path, line.landed_at, line.event_id, member.key AS field_name, member.value,
    member.key IN ('event_id', 'customer_id', 'event_type', 'product_id', 'event_timestamp')
        AS is_declared,
    CASE member.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'OBJECT' THEN 'struct'
        WHEN 'UBIGINT' THEN if(try_cast(member.value AS BIGINT) IS NULL, 'double', 'bigint')
        ELSE nullif(lower(member.type), 'null')
    END AS kind
FROM ${event_lines} AS line, json_each(line.record) AS member
