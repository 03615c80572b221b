WITH changed AS (
    SELECT event_date, event_type
    FROM (
        SELECT * FROM ${fact_clickstream}
        UNION ALL
        SELECT * FROM ${fact_clickstream event_rows=early_event_rows})
    GROUP BY event_date, event_type, event_id, customer_id
    HAVING count(*) = 1)
SELECT *, EXISTS (
    SELECT 1 FROM changed AS c
    WHERE c.event_date IS NOT DISTINCT FROM v.event_date
        AND c.event_type IS NOT DISTINCT FROM v.event_type
) AS touched
FROM ${mv_cart_funnel_daily} AS v
