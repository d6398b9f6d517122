SELECT contact_id, min(event_time) AS first_seen, count(*) FILTER (event_type = 'delivered') AS delivered_rows,
       count(*) FILTER (event_type = 'opened') AS opened_rows, count(*) FILTER (event_type = 'clicked') AS clicked_rows,
       max(event_time) FILTER (reacted) AS last_activity,
       first(campaign_id ORDER BY event_time DESC, campaign_id DESC) FILTER (reacted) AS last_campaign_id,
       count(DISTINCT CAST(event_time AS DATE)) FILTER (reacted) AS active_days
FROM (SELECT *, event_type IN ('opened', 'clicked') AS reacted FROM mail_events)
GROUP BY contact_id
