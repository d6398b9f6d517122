SELECT * FROM mail_events
WHERE contact_id NOT IN (
    SELECT contact_id FROM stats_responses GROUP BY contact_id
    HAVING max(response_id) = max(response_id) FILTER (http_status = 404)
)
