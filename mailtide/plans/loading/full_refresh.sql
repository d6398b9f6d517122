-- uses: export_events, export_campaigns, requested_events, rejected_campaigns
WITH everything AS (
    SELECT 'mail_events' AS table_name, 'stored' AS side, campaign_id FROM mail_events
    UNION ALL SELECT 'mail_events', if(reason IS NULL, 'fresh', 'rejected'), campaign_id FROM requested_events
    UNION ALL SELECT 'campaigns', 'stored', campaign_id FROM campaigns
    UNION ALL SELECT 'campaigns', 'fresh', campaign_id FROM export_campaigns
    UNION ALL SELECT 'campaigns', 'rejected', campaign_id FROM rejected_campaigns
    UNION ALL SELECT unnest(['mail_events', 'campaigns']), NULL, NULL
)
SELECT table_name, count(*) FILTER (side = 'stored') AS rows_before, count(*) FILTER (side = 'fresh') AS rows_extracted,
       count(*) FILTER (side = 'rejected') AS rows_rejected, rows_extracted > 0 AS replaced,
       if(replaced, rows_extracted, rows_before) AS rows_after,
       if(replaced, count(DISTINCT campaign_id) FILTER (side = 'fresh'),
                    count(DISTINCT campaign_id) FILTER (side = 'stored')) AS distinct_campaigns
FROM everything
GROUP BY table_name
