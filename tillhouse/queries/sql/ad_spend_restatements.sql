WITH pulled AS (
    SELECT DISTINCT *, timezone('UTC', ingestion_timestamp) AS pull FROM ad_spend_pulls),
steps AS (
    SELECT pull AS later, lag(pull) OVER (ORDER BY pull) AS earlier
    FROM (SELECT DISTINCT pull FROM pulled)),
figures AS (
    SELECT later, pull = later AS is_new, spend_date, channel,
        sum(round(spend * 100)::BIGINT)::BIGINT AS cents, count(DISTINCT campaign_id) AS campaigns
    FROM pulled
    JOIN steps ON pull IN (earlier, later) AND spend_date < earlier::DATE
    WHERE channel IS NOT NULL
    GROUP BY ALL)
SELECT later AS ingestion_timestamp, spend_date, channel,
    CASE WHEN o.is_new IS NULL THEN 'insert' WHEN n.is_new IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    o.cents AS old_spend_cents, n.cents AS new_spend_cents,
    o.campaigns AS old_campaigns, n.campaigns AS new_campaigns
FROM (FROM figures WHERE NOT is_new) AS o
FULL JOIN (FROM figures WHERE is_new) AS n USING (later, spend_date, channel)
WHERE o.cents IS DISTINCT FROM n.cents OR o.campaigns IS DISTINCT FROM n.campaigns
