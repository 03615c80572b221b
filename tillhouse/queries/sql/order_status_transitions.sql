WITH versions AS (
    SELECT * FROM ${ranked_orders}
    WHERE updated_at IS NOT NULL AND order_status IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY order_id, updated_at)),
stays AS (
    SELECT * FROM versions
    QUALIFY order_status IS DISTINCT FROM
        lag(order_status) OVER (PARTITION BY order_id ORDER BY updated_at)),
moves AS (
    SELECT order_id, order_status AS from_status, lead(order_status) OVER later AS to_status,
        (epoch_us(lead(updated_at) OVER later) - epoch_us(updated_at)) / 3600e6 AS stayed
    FROM stays
    WINDOW later AS (PARTITION BY order_id ORDER BY updated_at))
SELECT from_status, to_status, count(*) AS transition_count,
    count(DISTINCT order_id) AS order_count, avg(stayed) AS mean_hours, max(stayed) AS max_hours
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
