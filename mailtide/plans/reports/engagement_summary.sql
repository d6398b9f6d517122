-- uses: described_campaigns
SELECT coalesce(label, 'ALL') AS send_month, coalesce(segment, 'ALL') AS segment, count(*) AS event_rows,
       count(DISTINCT contact_id) FILTER (event_type = 'delivered') AS contacts_reached,
       count(DISTINCT contact_id) FILTER (event_type = 'opened') AS contacts_opened,
       count(DISTINCT contact_id) FILTER (event_type = 'clicked') AS contacts_clicked
FROM (
    SELECT *, coalesce(strftime(month, '%Y-%m'), 'unknown') AS label
    FROM mail_events JOIN described_campaigns USING (campaign_id)
    WHERE event_type IN ('delivered', 'opened', 'clicked')
)
GROUP BY CUBE (label, segment)
HAVING count(*) > 0
