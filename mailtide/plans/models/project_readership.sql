-- uses: contact_month_series
WITH RECURSIVE states AS (
    SELECT unnest(['silent', 'light', 'heavy']) AS reader_state
), history AS (
    SELECT *, lead(reader_state) OVER (PARTITION BY contact_id ORDER BY month) AS next_state
    FROM (
        SELECT *, CASE WHEN total >= 5 THEN 'heavy' WHEN total >= 1 THEN 'light' ELSE 'silent' END AS reader_state
        FROM contact_month_series WHERE running_total > 0 AND year(month) = 2022
    )
), chances AS (
    SELECT reader_state, coalesce(next_state, reader_state) AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY reader_state) AS chance
    FROM states LEFT JOIN (FROM history WHERE next_state IS NOT NULL) USING (reader_state)
    GROUP BY reader_state, next_state
), projected AS (
    SELECT 0 AS months_ahead, reader_state, CAST(count(contact_id) AS DOUBLE) AS expected_contacts
    FROM states LEFT JOIN (FROM history WHERE next_state IS NULL) USING (reader_state) GROUP BY reader_state
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_contacts * chance)
    FROM projected JOIN chances USING (reader_state) WHERE months_ahead < 12 GROUP BY months_ahead, target
)
SELECT * FROM projected
