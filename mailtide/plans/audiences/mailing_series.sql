-- uses: similar_campaign_audiences
WITH RECURSIVE links AS (
    SELECT unnest([campaign_a, campaign_b]) AS campaign_id, unnest([campaign_b, campaign_a]) AS neighbour
    FROM similar_campaign_audiences
), reached AS (
    SELECT campaign_id, campaign_id AS origin FROM mail_events WHERE event_type = 'delivered'
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (campaign_id) WHERE origin < neighbour
)
SELECT campaign_id, min(origin) AS series_id, count(*) OVER (PARTITION BY min(origin)) AS series_size
FROM reached
GROUP BY campaign_id
