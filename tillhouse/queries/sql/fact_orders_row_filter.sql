SELECT * FROM ${visible_orders}
WHERE principal_name IN ('regional_analyst', 'finance_lead', 'contractor', 'visitor')
