-- uses: answer_events
SELECT start_date, end_date, event_type, count(*) AS event_rows,
       count(*) FILTER (CAST(event_time AS DATE) NOT BETWEEN start_date AND end_date) AS outside_period,
       count(*) FILTER (period_rank > 1) AS seen_earlier
FROM (
    SELECT *, rank() OVER (PARTITION BY contact_id, campaign_id, event_type, event_time, link ORDER BY start_date)
                  AS period_rank
    FROM answer_events WHERE reason IS NULL
)
GROUP BY ALL
