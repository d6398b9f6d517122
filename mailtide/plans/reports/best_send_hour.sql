-- uses: first_opens
WITH hours AS (
    SELECT contact_id, CAST(hour(first_open) AS INT) AS hour, count(*) AS opens FROM first_opens GROUP BY ALL
), contacts AS (
    SELECT contact_id, CAST(coalesce(sum(opens), 0) AS BIGINT) AS first_opens,
           first(hour ORDER BY opens DESC, hour) AS own_hour
    FROM (SELECT DISTINCT contact_id FROM mail_events) LEFT JOIN hours USING (contact_id) GROUP BY ALL
)
SELECT contact_id, first_opens, if(first_opens >= 5, 'own', 'overall') AS basis,
       if(first_opens >= 5, own_hour, (SELECT hour FROM hours GROUP BY hour ORDER BY sum(opens) DESC, hour LIMIT 1))
           AS send_hour
FROM contacts
