-- uses: sends
SELECT contact_id, campaign_id, sent_at AS delivered_at, sent_at + INTERVAL 72 HOUR AS due_at
FROM sends
WHERE due_at < (SELECT max(event_time) FROM mail_events)
    AND NOT EXISTS (
        SELECT 1 FROM mail_events AS reaction
        WHERE reaction.contact_id = sends.contact_id AND reaction.campaign_id = sends.campaign_id
            AND event_type IN ('opened', 'clicked') AND event_time BETWEEN sent_at AND sent_at + INTERVAL 72 HOUR
    )
