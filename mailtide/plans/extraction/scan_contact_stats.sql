-- uses: request_grid, stats_answers
SELECT contact_id, start_date, end_date,
       CASE WHEN response_id IS NOT NULL THEN 'completed' WHEN asked THEN 'failed' ELSE 'never_asked' END
           AS request_state,
       response_id, len(json_extract(body, '$.delivered[*]')) AS deliveries,
       len(json_extract(body, '$.opened[*]')) AS opens, len(json_extract(body, '$.clicked[*].links[*]')) AS links
FROM request_grid
LEFT JOIN stats_answers USING (contact_id, start_date, end_date)
LEFT JOIN (SELECT DISTINCT contact_id, start_date, end_date, true AS asked FROM stats_responses)
    USING (contact_id, start_date, end_date)
