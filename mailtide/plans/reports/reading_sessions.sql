WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER (PARTITION BY contact_id ORDER BY event_time)
                                    + INTERVAL 30 MINUTE, true) AS begins
    FROM mail_events WHERE event_type IN ('opened', 'clicked')
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY contact_id ORDER BY event_time) AS session_number FROM marked
)
SELECT contact_id, session_number, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) FILTER (event_type = 'opened') AS open_rows, count(*) FILTER (event_type = 'clicked') AS click_rows,
       count(DISTINCT campaign_id) AS campaign_count
FROM numbered
GROUP BY ALL
