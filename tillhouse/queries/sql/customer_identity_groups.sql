WITH RECURSIVE contacts AS (
    SELECT customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS contact
    FROM customer_feed
    WHERE contains(email, '@')
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM customer_feed
    WHERE length(contact) >= 7),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM contacts AS a JOIN contacts AS b USING (contact)
    WHERE a.customer_id <> b.customer_id),
reachable (customer_id, member) AS (
    SELECT customer_id, customer_id FROM customer_feed WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON one = member)
SELECT customer_id, min(member) AS group_id, count(DISTINCT member) AS group_size
FROM reachable
GROUP BY ALL
