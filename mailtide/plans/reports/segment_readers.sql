-- Per segment and contact, the opens and the months that reach each threshold.
-- uses: segment_month_opens
SELECT segment, contact_id, CAST(sum(total) AS BIGINT) AS opens,
       count(*) AS months_open_1, count(*) FILTER (total >= 5) AS months_open_5
FROM segment_month_opens
GROUP BY ALL
