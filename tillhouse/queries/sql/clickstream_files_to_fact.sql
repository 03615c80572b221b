SELECT *, event_id NOT IN (SELECT event_id FROM ${fact_clickstream}) AS is_new
FROM ${fact_clickstream event_rows=event_rows_on_arrival}
