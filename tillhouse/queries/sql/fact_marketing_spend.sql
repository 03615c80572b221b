SELECT spend_date, channel, sum(spend) AS spend, count(DISTINCT campaign_id) AS campaign_count
FROM (SELECT DISTINCT * FROM ad_spend_pulls)
WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM ad_spend_pulls)
    AND spend_date IS NOT NULL AND channel IS NOT NULL
GROUP BY spend_date, channel
