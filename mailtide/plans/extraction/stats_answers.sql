-- The answer of each answered statistics request.
-- uses: good_responses
SELECT contact_id, start_date, end_date, max(response_id) AS response_id, arg_max(body, response_id) AS body
FROM good_responses WHERE source = 'stats_responses'
GROUP BY ALL
