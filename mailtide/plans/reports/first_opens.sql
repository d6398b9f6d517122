-- The earliest open of each contact and campaign.
SELECT contact_id, campaign_id, min(event_time) AS first_open
FROM mail_events WHERE event_type = 'opened' GROUP BY ALL
