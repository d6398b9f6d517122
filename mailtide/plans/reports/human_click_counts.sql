-- uses: sends
WITH clicks AS (
    SELECT *, coalesce(event_time BETWEEN sent_at AND sent_at + INTERVAL 10 SECOND, false) AS instant
    FROM mail_events LEFT JOIN sends USING (contact_id, campaign_id) WHERE event_type = 'clicked'
), judged AS (
    SELECT campaign_id, contact_id, count(DISTINCT link) FILTER (instant) >= 3 AS scanned,
           bool_and(instant) AS only_instant
    FROM clicks GROUP BY ALL
)
SELECT campaign_id, count(*) AS clickers, count(*) FILTER (scanned) AS scanned_clickers,
       count(*) FILTER (NOT (scanned AND only_instant)) AS human_clickers
FROM judged
GROUP BY ALL
