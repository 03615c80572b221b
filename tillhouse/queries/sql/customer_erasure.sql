WITH stored AS (
    SELECT 'bronze' AS table_name, * FROM ${customer_rows}
    UNION ALL
    SELECT 'quarantine', * FROM ${customer_rows} WHERE customer_id IS NULL
    UNION ALL
    SELECT 'silver', *, NULL FROM ${silver_customers}),
spelt AS (
    SELECT *, customer_id IN (SELECT customer_id FROM erasure_requests) AS is_requested,
        CASE WHEN contains(email, '@') THEN
            translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        END AS address,
        regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM stored),
marked AS (
    SELECT *, (is_requested OR customer_id IS NULL AND (
        address IN (SELECT address FROM spelt WHERE is_requested)
        OR length(digits) >= 7 AND digits IN (SELECT digits FROM spelt WHERE is_requested))
    ) IS TRUE AS erased
    FROM spelt)
SELECT * EXCLUDE (is_requested, address, digits)
    REPLACE (if(erased, NULL, email) AS email, if(erased, NULL, phone) AS phone)
FROM marked
