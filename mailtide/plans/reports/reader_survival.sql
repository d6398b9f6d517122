WITH readers AS (
    SELECT CAST(max(event_time) AS DATE) AS last_day,
           CAST((last_day - CAST(min(event_time) AS DATE)) // 7 AS INT) AS lifetime_weeks
    FROM mail_events WHERE event_type = 'opened' GROUP BY contact_id
), counted AS (
    SELECT lifetime_weeks, CAST(sum(count(*)) OVER (ORDER BY lifetime_weeks DESC) AS BIGINT) AS at_risk,
           count(*) FILTER (last_day < '2023-01-01') AS lapsed,
           count(*) FILTER (last_day >= '2023-01-01') AS censored
    FROM readers GROUP BY lifetime_weeks
)
SELECT *, product(1 - lapsed / at_risk) OVER (ORDER BY lifetime_weeks) AS survival FROM counted
