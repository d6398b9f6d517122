-- uses: described_campaigns
SELECT mail_events.*, name AS campaign_name, month AS send_month, segment, name IS NULL AS orphan
FROM mail_events LEFT JOIN described_campaigns USING (campaign_id)
