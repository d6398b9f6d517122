WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER (PARTITION BY contact_id ORDER BY event_time)
                                    + INTERVAL 2 SECOND, true) AS begins
    FROM mail_events WHERE event_type = 'clicked'
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY contact_id ORDER BY event_time) AS burst FROM marked
)
SELECT contact_id, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS click_rows,
       count(DISTINCT link) AS links
FROM numbered
GROUP BY contact_id, burst HAVING links >= 3
