-- uses: segment_month_opens
WITH grid AS (
    SELECT *, CAST(unnest(range(1, 13)) AS INT) AS min_months
    FROM (SELECT *, CAST(unnest(range(1, 11)) AS INT) AS min_opens FROM (SELECT unnest(['ACTU', 'VILLE']) AS segment))
), passing AS (
    SELECT segment, min_opens, min_months, contact_id
    FROM grid JOIN segment_month_opens USING (segment)
    WHERE total >= min_opens
    GROUP BY ALL HAVING count(*) >= min_months
)
SELECT segment, min_opens, min_months, count(contact_id) AS contacts
FROM grid LEFT JOIN passing USING (segment, min_opens, min_months)
GROUP BY ALL
