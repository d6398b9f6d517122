-- uses: request_grid, stats_answers, requested_events
WITH requests AS (
    SELECT start_date, count(*) AS expected, count(response_id) AS completed, count(asked) AS asked
    FROM request_grid
    LEFT JOIN stats_answers USING (contact_id, start_date, end_date)
    LEFT JOIN (SELECT DISTINCT contact_id, start_date, end_date, true AS asked FROM stats_responses)
        USING (contact_id, start_date, end_date)
    GROUP BY ALL
), extracted AS (
    SELECT start_date, count(*) - count(reason) AS loaded, count(reason) AS rejected FROM requested_events GROUP BY ALL
)
SELECT start_date, end_date, coalesce(requests.expected, 0) AS expected, coalesce(requests.completed, 0) AS completed,
       coalesce(asked - requests.completed, 0) AS failed, coalesce(requests.expected - asked, 0) AS never_asked,
       coalesce(loaded, 0) AS rows_loaded, coalesce(rejected, 0) AS rows_rejected
FROM extract_periods LEFT JOIN requests USING (start_date) LEFT JOIN extracted USING (start_date)
