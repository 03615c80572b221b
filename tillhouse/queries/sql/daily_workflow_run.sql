SELECT 'mv_revenue_by_category_month' AS view_name, category AS group_value,
    month::DATE AS period_start, total_revenue, order_count AS item_count,
    NULL::BIGINT AS customer_count
FROM ${mv_revenue_by_category_month order_rows=order_rows_after_run}
UNION ALL
SELECT 'mv_revenue_by_region_month', region, month::DATE, total_revenue, order_count,
    unique_customers
FROM ${mv_revenue_by_region_month order_rows=order_rows_after_run}
UNION ALL
SELECT 'mv_cart_funnel_daily', event_type, event_date, NULL, event_count, unique_users
FROM ${mv_cart_funnel_daily event_rows=event_rows_after_run}
