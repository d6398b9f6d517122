SELECT contact_id, campaign_id, event_type, link, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) AS source_rows, count(DISTINCT event_time) AS occurrences, max(event_count) AS max_count
FROM mail_events
GROUP BY ALL
