-- A band that is absent in one of the two months is taken to have the same rate in both.
-- uses: sends
WITH aged AS (
    SELECT CAST(date_trunc('month', sent_at) AS DATE) AS month, CAST(opened AS INT) AS opened,
           date_diff('month', min(month) OVER (PARTITION BY contact_id), month) AS tenure,
           dense_rank() OVER (ORDER BY month) AS step
    FROM sends
), bands AS (
    SELECT step, len([start FOR start IN [1, 3, 6] IF tenure >= start]) AS band, avg(opened) AS rate,
           count(*) / sum(count(*)) OVER (PARTITION BY step) AS share
    FROM aged GROUP BY step, band
), effects AS (
    SELECT step,
           sum((coalesce(b.share, 0) - coalesce(a.share, 0))
               * (coalesce(a.rate, b.rate) + coalesce(b.rate, a.rate)) / 2) AS mix_effect,
           sum(coalesce((b.rate - a.rate) * (a.share + b.share) / 2, 0)) AS behaviour_effect
    FROM (SELECT * REPLACE (step + 1 AS step) FROM bands) AS a FULL JOIN bands AS b USING (step, band)
    WHERE step > 1 GROUP BY step
)
SELECT month, count(*) AS sends, avg(opened) AS open_rate, mix_effect + behaviour_effect AS rate_change, mix_effect,
       behaviour_effect
FROM aged LEFT JOIN effects USING (step)
GROUP BY month, mix_effect, behaviour_effect
