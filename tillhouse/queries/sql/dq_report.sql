SELECT rule_name,
    count(*) FILTER (list_contains(string_split(failed_rules, ','), rule_name)) AS violations,
    count(accepted) AS rows_checked,
    violations = 0 AS passed
FROM (VALUES ('null_customer_id'), ('null_order_id'), ('null_order_date'), ('min_amount'))
    AS rules (rule_name)
LEFT JOIN ${dq_split} ON TRUE
GROUP BY rule_name
