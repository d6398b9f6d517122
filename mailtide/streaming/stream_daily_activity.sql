SELECT campaign_id, CAST(event_time AS DATE) AS event_date,
       count(*) FILTER (event_type = 'delivered') AS deliveries, count(*) FILTER (event_type = 'opened') AS opens,
       count(*) FILTER (event_type = 'clicked') AS link_clicks, max(event_time) AS last_event
FROM (SELECT DISTINCT * EXCLUDE (event_count) FROM mail_events WHERE event_type IN ('delivered', 'opened', 'clicked'))
GROUP BY ALL
