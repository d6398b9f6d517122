-- uses: sends
WITH RECURSIVE fitted AS (
    SELECT 0 AS pass, contact_id, campaign_id, CAST(opened AS INT) AS y, avg(y) OVER () AS mean,
           CAST(0 AS DOUBLE) AS effect
    FROM sends
    UNION ALL
    SELECT pass + 1, contact_id, campaign_id, y, mean,
           sum(y - mean - eagerness) OVER campaign / (count(*) OVER campaign + 5)
    FROM (
        SELECT *, sum(y - mean - effect) OVER contact / (count(*) OVER contact + 5) AS eagerness
        FROM fitted WHERE pass < 10
        WINDOW contact AS (PARTITION BY contact_id)
    )
    WINDOW campaign AS (PARTITION BY campaign_id)
)
SELECT campaign_id, count(*) AS sends, avg(y) AS open_rate, any_value(mean + effect) AS adjusted_rate
FROM fitted WHERE pass = 10
GROUP BY campaign_id
