-- Every campaign row with its UTC send time, send month and segment.
SELECT *, CAST(date_trunc('month', sent_at) AS DATE) AS month
FROM (
    SELECT campaigns.*,
           CASE WHEN contains(translate(subject, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              'contact.ville')
                THEN 'VILLE' ELSE 'ACTU' END AS segment,
           sent_raw BETWEEN '2022-01-01' AND '2022-12-31' AS in_report_year,
           regexp_extract(
               sent_raw,
               '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?)'
                   || '(?:Z|([+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00)))?)?$',
               ['day', 'clock', 'zone']) AS iso,
           CASE WHEN iso['day'] >= '0001' THEN TRY_CAST(trim(iso['day'] || ' ' || iso['clock']) AS TIMESTAMP) END
               - CAST(if(iso['zone'] = '', '00:00', ltrim(iso['zone'], '+')) || ':00' AS INTERVAL) AS sent_at
    FROM campaigns
)
