-- uses: normalize_events
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, event_type,
       count(*) FILTER (fate = 'unchanged') AS unchanged_rows, count(*) FILTER (fate = 'added') AS added_rows,
       count(*) FILTER (fate = 'removed') AS removed_rows,
       count(DISTINCT contact_id) FILTER (fate <> 'unchanged') AS contacts_affected
FROM (
    SELECT *, 'unchanged' AS fate FROM (FROM mail_events INTERSECT ALL FROM normalize_events)
    UNION ALL SELECT *, 'added' FROM (FROM normalize_events EXCEPT ALL FROM mail_events)
    UNION ALL SELECT *, 'removed' FROM (FROM mail_events EXCEPT ALL FROM normalize_events)
)
GROUP BY ALL
