WITH counts AS (
    SELECT campaign_id, count(*) - count(contact_id) AS campaign_rows, count(contact_id) AS event_rows,
           count(DISTINCT contact_id) AS contacts
    FROM (SELECT campaign_id, contact_id FROM mail_events UNION ALL SELECT campaign_id, NULL FROM campaigns)
    GROUP BY ALL
)
SELECT campaign_id,
       CASE WHEN campaign_rows = 0 THEN 'orphan' WHEN event_rows = 0 THEN 'no_events'
            WHEN campaign_rows > 1 THEN 'multiplied' END AS problem,
       campaign_rows, event_rows, contacts, event_rows * (campaign_rows - 1) AS row_change
FROM counts WHERE problem IS NOT NULL
