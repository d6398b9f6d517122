-- uses: normalize_events
SELECT contact_id, campaign_id, max(event_count) AS event_count, event_time, link, event_type,
       CASE WHEN NOT bool_or(stored) THEN 'inserted'
            WHEN max(event_count) IS DISTINCT FROM max(event_count) FILTER (stored) THEN 'updated'
            ELSE 'kept' END AS action
FROM (SELECT *, true AS stored FROM mail_events UNION ALL SELECT *, false FROM normalize_events)
GROUP BY ALL
