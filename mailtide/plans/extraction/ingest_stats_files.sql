-- uses: good_responses
WITH good AS (
    SELECT response_id, len(json_extract(body, '$.delivered[*]')) AS deliveries,
           len(json_extract(body, '$.opened[*]')) AS opens, len(json_extract(body, '$.clicked[*].links[*]')) AS links
    FROM good_responses WHERE source = 'stats_responses'
)
SELECT DISTINCT response_id, contact_id, start_date,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN good.response_id IS NULL THEN 'malformed' ELSE 'good' END AS state,
       deliveries, opens, links
FROM stats_responses LEFT JOIN good USING (response_id)
