-- uses: listed_accounts, expected_pages, pending_requests, export_events, listed_campaigns
WITH missing AS (
    SELECT collection FROM listed_accounts WHERE NOT probed
    UNION ALL SELECT collection FROM expected_pages WHERE response_id IS NULL
    UNION ALL SELECT 'contacts' FROM pending_requests
), loads AS (
    SELECT 'events' AS load_name, (SELECT count(*) FROM missing WHERE collection = 'contacts') AS unanswered,
           (SELECT count(*) FROM export_events) AS extracted, (SELECT count(*) FROM mail_events) AS rows_before
    UNION ALL
    SELECT load_name, (SELECT count(*) FROM missing WHERE collection = 'campaigns'),
           (SELECT count(*) FROM listed_campaigns WHERE len(missing) = 0 AND status = wanted),
           (SELECT count(*) FROM campaigns)
    FROM (VALUES ('campaigns', 'sent'), ('recalled_campaigns', 'recalled')) AS statuses (load_name, wanted)
)
SELECT load_name, unanswered,
       CASE WHEN unanswered > 0 THEN 'failed' WHEN extracted = 0 THEN 'empty' ELSE 'replaced' END AS outcome,
       rows_before, if(outcome = 'replaced', extracted, rows_before) AS rows_after
FROM loads
