WITH marked AS (
    SELECT *, coalesce(fetched_at > lag(fetched_at) OVER (ORDER BY fetched_at) + INTERVAL 1 MINUTE, true) AS begins
    FROM stats_responses WHERE http_status = 429
)
SELECT min(fetched_at) AS episode_start, max(fetched_at) AS episode_end, count(DISTINCT response_id) AS throttled,
       count(DISTINCT contact_id) AS contacts
FROM (SELECT *, count(*) FILTER (begins) OVER (ORDER BY fetched_at) AS episode FROM marked)
GROUP BY episode HAVING throttled >= 3
