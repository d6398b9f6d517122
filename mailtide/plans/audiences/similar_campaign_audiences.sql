WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS size
    FROM (SELECT DISTINCT campaign_id, contact_id FROM mail_events WHERE event_type = 'delivered')
)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_contacts,
       shared_contacts / (a.size + b.size - shared_contacts) AS similarity
FROM audiences AS a JOIN audiences AS b ON a.contact_id = b.contact_id AND a.campaign_id < b.campaign_id
GROUP BY a.campaign_id, a.size, b.campaign_id, b.size
HAVING shared_contacts >= 5 AND similarity >= 0.75
