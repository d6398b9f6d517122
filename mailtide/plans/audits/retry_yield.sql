-- uses: good_responses
WITH judged AS (
    SELECT DISTINCT contact_id, start_date, end_date, response_id,
           response_id IN (SELECT response_id FROM good_responses WHERE source = 'stats_responses') AS good,
           CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status = 200 THEN 'malformed'
                WHEN http_status = 429 THEN 'throttled' WHEN http_status BETWEEN 400 AND 499 THEN 'refused'
                ELSE 'server_error' END AS failure
    FROM stats_responses
), retried AS (
    SELECT good, lag(failure) OVER in_order AS after_failure,
           CAST(least(row_number() OVER in_order, 5) AS INT) AS attempt
    FROM judged
    WINDOW in_order AS (PARTITION BY contact_id, start_date, end_date ORDER BY response_id)
    QUALIFY NOT bool_or(good) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT after_failure, attempt, count(*) AS retries, count(*) FILTER (good) AS recovered,
       recovered / retries AS recovery_rate
FROM retried
GROUP BY after_failure, attempt
