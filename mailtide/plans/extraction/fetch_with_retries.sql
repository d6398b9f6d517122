-- uses: good_responses
WITH attempted AS (
    SELECT contact_id, start_date, end_date,
           format('contacts/{}/campaignStats?startDate={}&endDate={}', contact_id, start_date, end_date) AS endpoint,
           CAST(row_number() OVER in_order AS INT) AS attempts,
           CASE WHEN response_id IN (SELECT response_id FROM good_responses WHERE source = 'stats_responses') THEN 'ok'
                WHEN http_status BETWEEN 400 AND 499 AND http_status <> 429 THEN 'refused'
                WHEN attempts = 3 OR lead(response_id) OVER in_order IS NULL THEN 'gave_up' END AS outcome,
           response_id, http_status
    FROM (SELECT DISTINCT * FROM stats_responses)
    WINDOW in_order AS (PARTITION BY contact_id, start_date, end_date ORDER BY response_id)
)
SELECT * FROM attempted WHERE outcome IS NOT NULL
QUALIFY attempts = min(attempts) OVER (PARTITION BY contact_id, start_date, end_date)
