WITH versions AS (
    SELECT * FROM ${ranked_orders}
    WHERE updated_at IS NOT NULL AND order_status IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY order_id, updated_at)),
marked AS (
    SELECT *, order_status IS DISTINCT FROM
        lag(order_status) OVER (PARTITION BY order_id ORDER BY updated_at) AS enters
    FROM versions),
states AS (
    SELECT *, max(updated_at::DATE) FILTER (enters)
        OVER (PARTITION BY order_id ORDER BY updated_at) AS since
    FROM marked),
standing AS (
    SELECT report_date, order_status, amount, report_date - since AS age
    FROM (SELECT DISTINCT updated_at::DATE AS report_date FROM versions)
    JOIN states ON updated_at::DATE <= report_date
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY order_id, report_date))
SELECT report_date, order_status, count(*) AS order_count,
    coalesce(sum(round(amount * 100)::BIGINT), 0)::BIGINT AS amount_cents,
    count(*) FILTER (age = 0) AS entered_count, avg(age) AS mean_age_days,
    max(age)::INT AS max_age_days
FROM standing
GROUP BY ALL
