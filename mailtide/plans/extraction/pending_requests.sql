-- uses: request_grid, stats_answers
SELECT contact_id, start_date, end_date, endpoint, count(DISTINCT response_id) AS attempts,
       first(http_status ORDER BY response_id DESC) AS last_status
FROM request_grid
ANTI JOIN stats_answers USING (contact_id, start_date, end_date)
LEFT JOIN stats_responses USING (contact_id, start_date, end_date)
GROUP BY ALL
