-- One row per delivered contact and campaign, with its first delivery and what followed.
WITH delivered AS (
    SELECT contact_id, campaign_id, min(event_time) AS sent_at
    FROM mail_events WHERE event_type = 'delivered' GROUP BY ALL
)
SELECT contact_id, campaign_id, sent_at,
       bool_or(event_type = 'opened') AS opened,
       bool_or(event_type = 'clicked') AS clicked,
       min(event_time) FILTER (event_type = 'opened' AND event_time >= sent_at) AS opened_at,
       max(event_time) FILTER (event_type = 'clicked') AS last_click,
       (epoch_us(opened_at) - epoch_us(sent_at)) // 1000000 AS delay
FROM delivered JOIN mail_events USING (contact_id, campaign_id)
GROUP BY contact_id, campaign_id, sent_at
