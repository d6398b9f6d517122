WITH calendar AS (
    SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2023-03-12', INTERVAL 1 DAY)) AS DATE) AS report_date
), active AS (
    SELECT DISTINCT contact_id, CAST(event_time AS DATE) AS day
    FROM mail_events WHERE event_type IN ('opened', 'clicked')
)
SELECT report_date,
       count(DISTINCT contact_id) FILTER (day = report_date) AS readers_1d,
       count(DISTINCT contact_id) FILTER (day > report_date - 7) AS readers_7d,
       count(DISTINCT contact_id) AS readers_30d,
       readers_1d / nullif(readers_30d, 0) AS stickiness
FROM calendar LEFT JOIN active ON day BETWEEN report_date - 29 AND report_date
GROUP BY report_date
