SELECT contact_id, campaign_id, nullif(event_count, 0) AS event_count,
       strftime(event_time, '%Y-%m-%dT%H:%M:%S.%fZ') AS time_text,
       coalesce(nullif(link, ''), 'NULL') AS link, event_type
FROM mail_events
