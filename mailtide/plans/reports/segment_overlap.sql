-- uses: described_campaigns
SELECT event_type, count(*) AS contacts,
       count(*) FILTER (segments = ['ACTU']) AS actu_only,
       count(*) FILTER (segments = ['VILLE']) AS ville_only,
       count(*) FILTER (len(segments) = 2) AS both_segments
FROM (
    SELECT event_type, contact_id, list(DISTINCT segment) AS segments
    FROM mail_events JOIN described_campaigns USING (campaign_id)
    WHERE in_report_year GROUP BY ALL
)
GROUP BY ALL
