WITH readers AS (
    SELECT principal_name, coalesce(list_contains(group_names, 'pii-authorized'), FALSE) AS cleared
    FROM (VALUES ('privacy_officer'), ('regional_analyst'), ('visitor')) AS asked (principal_name)
    LEFT JOIN principal_access USING (principal_name))
SELECT principal_name, customer_id, name,
    if(cleared, email, substring(email, 1, 2) || '***@masked.com') AS email,
    if(cleared, phone, '***-***-****') AS phone, region
FROM readers, ${silver_customers}
