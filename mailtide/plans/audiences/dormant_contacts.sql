-- uses: sends
SELECT contact_id, last_activity, count(*) AS unheeded_sends, min(sent_at) AS first_unheeded,
       max(sent_at) AS last_unheeded
FROM sends
LEFT JOIN (
    SELECT contact_id, max(event_time) AS last_activity
    FROM mail_events WHERE event_type IN ('opened', 'clicked') GROUP BY ALL
) USING (contact_id)
WHERE last_activity IS NULL OR sent_at > last_activity
GROUP BY ALL HAVING count(*) >= 10
