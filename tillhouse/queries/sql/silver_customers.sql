SELECT customer_id, name, email, phone, region, customer_segment, updated_at
FROM ${ranked_customers}
WHERE place = 1
