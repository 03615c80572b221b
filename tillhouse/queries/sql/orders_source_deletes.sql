SELECT table_name, order_id AS row_key, order_date AS row_date, amount,
    NULL::BIGINT AS order_count, NULL::BIGINT AS unique_customers
FROM ${silver_orders order_rows=undeleted_order_rows},
    (VALUES ('silver_orders'), ('fact_orders')) AS tables (table_name)
UNION ALL
SELECT 'mv_revenue_by_category_month', category, month::DATE, total_revenue, order_count, NULL
FROM ${mv_revenue_by_category_month order_rows=undeleted_order_rows}
UNION ALL
SELECT 'mv_revenue_by_region_month', region, month::DATE, total_revenue, order_count,
    unique_customers
FROM ${mv_revenue_by_region_month order_rows=undeleted_order_rows}
