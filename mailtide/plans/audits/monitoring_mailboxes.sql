SELECT contact_id, count(DISTINCT campaign_id) FILTER (event_type = 'delivered') AS campaigns_received,
       count(*) FILTER (event_type = 'opened') AS open_rows,
       campaigns_received
           / (SELECT nullif(count(DISTINCT campaign_id), 0) FROM mail_events WHERE event_type = 'delivered')
           AS campaign_share,
       open_rows / (SELECT nullif(count(*), 0) FROM mail_events WHERE event_type = 'opened') AS open_share
FROM mail_events
GROUP BY contact_id HAVING campaign_share >= 0.8
