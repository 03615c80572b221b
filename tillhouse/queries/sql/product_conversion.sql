WITH browsing AS (
    SELECT product_id, date_trunc('month', event_date)::TIMESTAMP AS month,
        count(*) FILTER (event_type = 'page_view') AS viewed,
        count(*) FILTER (event_type = 'add_to_cart') AS added,
        count(*) FILTER (event_type = 'checkout') AS checked_out
    FROM ${fact_clickstream}
    WHERE event_type IN ('page_view', 'add_to_cart', 'checkout')
    GROUP BY ALL),
buying AS (
    SELECT product_id, date_trunc('month', order_date)::TIMESTAMP AS month, count(*) AS ordered,
        sum(amount) AS earned
    FROM ${silver_orders}
    GROUP BY ALL)
SELECT product_id, month, coalesce(viewed, 0) AS page_views, coalesce(added, 0) AS cart_adds,
    coalesce(checked_out, 0) AS checkouts, coalesce(ordered, 0) AS order_count,
    coalesce(earned, 0) AS revenue, order_count / nullif(page_views, 0) AS orders_per_view
FROM browsing
FULL JOIN buying USING (product_id, month)
WHERE product_id IS NOT NULL AND month IS NOT NULL
