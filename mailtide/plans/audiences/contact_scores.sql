WITH readers AS (
    SELECT contact_id, max(event_time) FILTER (event_type = 'opened') AS last_open,
           count(DISTINCT campaign_id) FILTER (event_type = 'opened') AS campaigns_opened,
           count(DISTINCT campaign_id) FILTER (event_type = 'clicked') AS campaigns_clicked
    FROM mail_events GROUP BY contact_id HAVING campaigns_opened > 0
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_open) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY campaigns_opened) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY campaigns_clicked) - 1) // count(*) OVER () AS INT) AS click_score
FROM readers
