-- Opens per segment, contact and send month in the report year.
-- uses: described_campaigns
SELECT segment, contact_id, month, count(*) AS total
FROM mail_events JOIN described_campaigns USING (campaign_id)
WHERE event_type = 'opened' AND in_report_year
GROUP BY ALL
