-- uses: described_campaigns
SELECT count(DISTINCT contact_id) AS contacts_reached, segment
FROM mail_events JOIN described_campaigns USING (campaign_id)
WHERE event_type = 'delivered' AND in_report_year
GROUP BY segment
