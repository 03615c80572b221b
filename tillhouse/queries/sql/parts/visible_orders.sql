SELECT p.principal_name, f.*
FROM principal_access AS p
JOIN ${fact_orders} AS f
    ON list_contains(p.group_names, 'global-access')
    OR (f.region IS NOT NULL AND list_contains(p.regions, f.region))
