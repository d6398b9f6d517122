-- uses: described_campaigns
WITH monthly AS (
    SELECT segment, contact_id, month, count(DISTINCT campaign_id) AS opened
    FROM mail_events JOIN described_campaigns USING (campaign_id)
    WHERE event_type = 'opened' AND month IS NOT NULL
    GROUP BY ALL
), yearly AS (
    SELECT CAST(year(month) AS INT) AS send_year, segment, contact_id, count(*) AS months, min(opened) AS fewest
    FROM monthly GROUP BY ALL
)
SELECT send_year, segment, count(*) AS contacts_opened,
       count(*) FILTER (months = 12) AS every_month_1,
       count(*) FILTER (months = 12 AND fewest >= 5) AS every_month_5
FROM yearly
GROUP BY ALL
