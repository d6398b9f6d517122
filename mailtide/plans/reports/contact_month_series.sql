-- uses: monthly_opens
WITH grid AS (
    SELECT contact_id,
           CAST(unnest(generate_series(DATE '2022-01-01', DATE '2023-03-01', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM (SELECT DISTINCT contact_id FROM monthly_opens WHERE month BETWEEN '2022-01-01' AND '2023-03-01')
), filled AS (
    SELECT contact_id, month, coalesce(total, 0) AS total FROM grid LEFT JOIN monthly_opens USING (contact_id, month)
)
SELECT *, total - lag(total) OVER in_order AS total_change,
       avg(total) OVER (in_order ROWS 2 PRECEDING) AS average_3,
       CAST(sum(total) OVER in_order AS BIGINT) AS running_total
FROM filled
WINDOW in_order AS (PARTITION BY contact_id ORDER BY month)
