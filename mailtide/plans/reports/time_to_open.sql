-- uses: sends
SELECT campaign_id, count(*) AS openers,
       list(delay ORDER BY delay)[(openers * 50 + 99) // 100] AS median_seconds,
       list(delay ORDER BY delay)[(openers * 90 + 99) // 100] AS p90_seconds,
       count(*) FILTER (delay < 3600) AS within_hour, count(*) FILTER (delay < 86400) AS within_day
FROM sends WHERE delay IS NOT NULL
GROUP BY campaign_id
