-- uses: requested_events
SELECT start_date, end_date, if(start_date < '2022-07-01', 1, 2) AS finished_in_run,
       count(*) FILTER (event_type = 'delivered') AS delivered_rows,
       count(*) FILTER (event_type = 'opened') AS opened_rows,
       count(*) FILTER (event_type = 'clicked') AS clicked_rows, count(DISTINCT contact_id) AS contacts
FROM extract_periods LEFT JOIN (SELECT * FROM requested_events WHERE reason IS NULL) USING (start_date, end_date)
GROUP BY ALL
