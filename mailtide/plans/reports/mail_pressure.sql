-- uses: sends
SELECT CAST(least(recent, 10) AS INT) AS pressure, count(*) AS sends, count(DISTINCT contact_id) AS contacts,
       avg(CAST(opened AS INT)) AS open_rate, avg(CAST(clicked AS INT)) AS click_rate
FROM (
    SELECT *, count(*) OVER (PARTITION BY contact_id ORDER BY sent_at
                             RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS recent
    FROM sends
)
GROUP BY ALL
