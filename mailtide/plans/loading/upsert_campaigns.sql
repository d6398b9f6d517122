-- uses: scan_campaigns
WITH best AS (
    SELECT * FROM (SELECT *, false AS fresh FROM campaigns UNION ALL SELECT *, true FROM scan_campaigns)
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, fresh
        ORDER BY sent_raw DESC, name DESC, subject DESC, campaign_type DESC, status DESC, test_sent DESC NULLS LAST) = 1
)
SELECT * EXCLUDE (fresh),
       CASE WHEN count(*) OVER (PARTITION BY campaign_id) = 1 THEN if(fresh, 'inserted', 'retained')
            WHEN count(*) OVER (PARTITION BY campaign_id, name, sent_raw, subject, test_sent, campaign_type, status) = 2
                THEN 'unchanged'
            ELSE 'updated' END AS action
FROM best
QUALIFY fresh = max(fresh) OVER (PARTITION BY campaign_id)
