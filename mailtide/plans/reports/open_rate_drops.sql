-- uses: sends
WITH counts AS (
    SELECT campaign_id, CAST(min(sent_at) AS DATE) AS first_day, count(*) AS sends,
           count(*) FILTER (opened) AS opened_sends
    FROM sends GROUP BY campaign_id
), compared AS (
    SELECT own.*, sum(peer.opened_sends) / sum(peer.sends) AS expected_rate
    FROM counts AS own JOIN counts AS peer ON peer.first_day BETWEEN own.first_day - 28 AND own.first_day - 1
    GROUP BY ALL
)
SELECT *, (opened_sends - sends * expected_rate) / sqrt(sends * expected_rate * (1 - expected_rate)) AS z_score
FROM compared
WHERE expected_rate NOT IN (0, 1) AND z_score < -3
