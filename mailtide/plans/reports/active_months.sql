-- uses: segment_month_opens
SELECT contact_id, count(*) AS months_open_1, count(*) FILTER (opens >= 5) AS months_open_5
FROM (SELECT contact_id, month, sum(total) AS opens FROM segment_month_opens GROUP BY ALL)
GROUP BY ALL
