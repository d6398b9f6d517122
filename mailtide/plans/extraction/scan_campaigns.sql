-- uses: listed_campaigns
SELECT campaign_id, name, sent_raw, subject, test_sent, campaign_type, status
FROM listed_campaigns WHERE len(missing) = 0 AND status = 'sent'
