SELECT * EXCLUDE (part) REPLACE (
    CASE WHEN part.y > '0000' THEN try(make_date(part.y::INT, part.m::INT, part.d::INT)) END
        AS order_date)
FROM (
    SELECT *, regexp_extract(
        trim(order_date, ' '), '(?s)^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T].*)?$', ['y', 'm', 'd']
    ) AS part
    FROM ${order_rows})
