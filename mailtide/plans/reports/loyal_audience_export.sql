-- uses: segment_readers
SELECT * FROM segment_readers WHERE 12 IN (months_open_1, months_open_5)
