SELECT field_name,
    CASE
        WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(kind) AS value_count,
    min(landed_at) FILTER (kind IS NOT NULL) AS first_landed_at,
    is_declared
FROM ${event_members}
GROUP BY field_name, is_declared
