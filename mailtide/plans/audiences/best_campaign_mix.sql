WITH RECURSIVE readers AS (
    SELECT DISTINCT contact_id, campaign_id FROM mail_events WHERE event_type = 'opened'
), picks AS (
    SELECT CAST([] AS BIGINT[]) AS picked, CAST(0 AS BIGINT) AS new_readers
    UNION ALL
    (
        SELECT list_append((SELECT picked FROM picks), campaign_id), count(*)
        FROM readers
        WHERE (SELECT len(picked) FROM picks) < 10
            AND contact_id NOT IN (
                SELECT contact_id FROM readers WHERE campaign_id IN (SELECT unnest(picked) FROM picks))
        GROUP BY campaign_id ORDER BY count(*) DESC, campaign_id LIMIT 1
    )
)
SELECT CAST(len(picked) AS INT) AS pick_number, picked[-1] AS campaign_id, new_readers,
       CAST(sum(new_readers) OVER (ORDER BY len(picked)) AS BIGINT) AS covered_readers
FROM picks WHERE len(picked) > 0
