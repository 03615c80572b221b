SELECT * FROM ${fact_clickstream} WHERE event_date BETWEEN DATE '2026-03-23' AND DATE '2026-03-29'
