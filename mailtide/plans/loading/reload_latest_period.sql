-- uses: stats_answers, answer_events
WITH latest AS (SELECT * FROM extract_periods ORDER BY start_date DESC LIMIT 1)
SELECT *, 'stored' AS origin FROM mail_events
WHERE NOT EXISTS (
    SELECT 1 FROM stats_answers JOIN latest USING (start_date, end_date)
    WHERE stats_answers.contact_id = mail_events.contact_id AND CAST(event_time AS DATE) BETWEEN start_date AND end_date
)
UNION ALL
SELECT contact_id, campaign_id, event_count, event_time, link, event_type, 'fresh'
FROM answer_events JOIN latest USING (start_date, end_date)
WHERE reason IS NULL AND CAST(event_time AS DATE) BETWEEN start_date AND end_date
