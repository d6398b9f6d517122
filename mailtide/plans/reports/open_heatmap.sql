-- uses: described_campaigns, first_opens
WITH grid AS (
    SELECT *, CAST(unnest(range(24)) AS INT) AS hour_of_day
    FROM (SELECT *, CAST(unnest(range(1, 8)) AS INT) AS week_day FROM (SELECT unnest(['ACTU', 'VILLE']) AS segment))
), opens AS (
    SELECT DISTINCT contact_id, campaign_id, segment, isodow(first_open) AS week_day, hour(first_open) AS hour_of_day
    FROM first_opens JOIN described_campaigns USING (campaign_id)
)
SELECT segment, week_day, hour_of_day, count(contact_id) AS first_opens,
       count(contact_id) / nullif(sum(count(contact_id)) OVER (PARTITION BY segment), 0) AS open_share
FROM grid LEFT JOIN opens USING (segment, week_day, hour_of_day)
GROUP BY segment, week_day, hour_of_day
