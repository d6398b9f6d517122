-- uses: segment_readers
SELECT segment, count(*) AS contacts_opened,
       count(*) FILTER (months_open_1 = 12) AS every_month_1,
       count(*) FILTER (months_open_5 = 12) AS every_month_5
FROM segment_readers
GROUP BY ALL
