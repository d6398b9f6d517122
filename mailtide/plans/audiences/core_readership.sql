-- Each pass keeps the links whose two ends had enough links, until a pass keeps them all.
WITH RECURSIVE peeled AS (
    SELECT DISTINCT contact_id, campaign_id, false AS stable FROM mail_events WHERE event_type = 'opened'
    UNION ALL
    SELECT contact_id, campaign_id, bool_and(strong) OVER ()
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY contact_id),
                        count(*) OVER (PARTITION BY campaign_id)) >= 5 AS strong
        FROM peeled WHERE NOT stable
    )
    QUALIFY strong
)
SELECT member_type, member_id, count(*) AS core_links
FROM (
    SELECT unnest(['contact', 'campaign']) AS member_type, unnest([contact_id, campaign_id]) AS member_id
    FROM peeled WHERE stable
)
GROUP BY ALL
