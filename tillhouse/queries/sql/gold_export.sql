SELECT table_name, order_id, event_id, customer_id, product_id, order_date, amount, order_status,
    region, event_type, event_timestamp, event_date, spend_date, channel, spend, campaign_count,
    product_name, category, name, customer_segment, effective_start_date, effective_end_date,
    is_current, month, total_revenue, order_count, unique_customers, unique_users, event_count
FROM (
    SELECT 'fact_orders' AS table_name, * FROM ${fact_orders}
    UNION ALL BY NAME
    SELECT 'fact_clickstream' AS table_name, * FROM ${fact_clickstream}
    UNION ALL BY NAME
    SELECT 'fact_marketing_spend' AS table_name, * FROM ${fact_marketing_spend}
    UNION ALL BY NAME
    SELECT 'dim_product_history' AS table_name, * FROM ${dim_product_history}
    UNION ALL BY NAME
    SELECT 'dim_customer_scd2' AS table_name, * FROM ${dim_customer_scd2}
    UNION ALL BY NAME
    SELECT 'mv_revenue_by_category_month' AS table_name, * FROM ${mv_revenue_by_category_month}
    UNION ALL BY NAME
    SELECT 'mv_revenue_by_region_month' AS table_name, * FROM ${mv_revenue_by_region_month}
    UNION ALL BY NAME
    SELECT 'mv_cart_funnel_daily' AS table_name, * FROM ${mv_cart_funnel_daily})
