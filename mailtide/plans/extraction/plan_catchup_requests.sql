WITH starts AS (
    SELECT contact_id,
           CAST(unnest(generate_series(greatest(CAST(max(event_time) AS DATE), DATE '2022-01-01'),
                                       DATE '2023-03-12', INTERVAL 90 DAY)) AS DATE) AS start_date
    FROM mail_events GROUP BY contact_id
)
SELECT *, least(start_date + 89, DATE '2023-03-12') AS end_date,
       format('contacts/{}/campaignStats?startDate={}&endDate={}', contact_id, start_date, end_date) AS endpoint
FROM starts
