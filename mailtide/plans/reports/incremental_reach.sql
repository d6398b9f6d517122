-- uses: sends
WITH counts AS (
    SELECT campaign_id, min(sent_at) AS first_delivery, count(*) AS recipients,
           count(*) FILTER (nth = 1) AS new_contacts
    FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY sent_at, campaign_id) AS nth FROM sends)
    GROUP BY campaign_id
)
SELECT *, CAST(sum(new_contacts) OVER (ORDER BY first_delivery, campaign_id) AS BIGINT) AS cumulative_reach
FROM counts
