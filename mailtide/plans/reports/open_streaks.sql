-- uses: monthly_opens
WITH numbered AS (
    SELECT contact_id, month,
           year(month) * 12 + month(month) - row_number() OVER (PARTITION BY contact_id ORDER BY month) AS island
    FROM monthly_opens WHERE month IS NOT NULL
), runs AS (
    SELECT contact_id, count(*) AS months, min(month) AS streak_start, max(month) AS streak_end,
           island - lag(island) OVER (PARTITION BY contact_id ORDER BY island) AS gap
    FROM numbered GROUP BY contact_id, island
)
SELECT contact_id, CAST(count(*) OVER reader AS INT) AS streaks, CAST(months AS INT) AS longest_months,
       streak_start, streak_end, CAST(coalesce(max(gap) OVER reader, 0) AS INT) AS longest_gap
FROM runs
WINDOW reader AS (PARTITION BY contact_id)
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY months DESC, streak_start DESC) = 1
