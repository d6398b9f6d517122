-- uses: good_responses
SELECT time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, count(*) AS responses, count(source) AS good,
       count(*) FILTER (http_status = 429) AS throttled, responses - good - throttled AS failed,
       (responses - good) * 5 > responses AS alert
FROM (SELECT DISTINCT response_id, fetched_at, http_status FROM stats_responses)
LEFT JOIN (SELECT response_id, source FROM good_responses WHERE source = 'stats_responses') USING (response_id)
GROUP BY window_start
