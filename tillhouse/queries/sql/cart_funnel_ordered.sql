WITH events AS (
    SELECT * FROM ${fact_clickstream} WHERE customer_id IS NOT NULL AND event_date IS NOT NULL),
views AS (SELECT * FROM events WHERE event_type = 'page_view'),
adds AS (
    SELECT * FROM events AS e
    SEMI JOIN views AS v
        ON v.customer_id = e.customer_id AND v.event_date = e.event_date
        AND v.event_timestamp <= e.event_timestamp
    WHERE e.event_type = 'add_to_cart'),
checkouts AS (
    SELECT * FROM events AS e
    SEMI JOIN adds AS a
        ON a.customer_id = e.customer_id AND a.event_date = e.event_date
        AND a.event_timestamp <= e.event_timestamp
    WHERE e.event_type = 'checkout')
SELECT event_date,
    count(DISTINCT customer_id) FILTER (event_type = 'page_view') AS viewed,
    count(DISTINCT customer_id) FILTER (event_type = 'add_to_cart') AS carted,
    count(DISTINCT customer_id) FILTER (event_type = 'checkout') AS checked_out,
    checked_out / viewed AS conversion
FROM (SELECT * FROM views UNION ALL SELECT * FROM adds UNION ALL SELECT * FROM checkouts)
GROUP BY event_date
