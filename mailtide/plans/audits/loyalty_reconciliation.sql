-- uses: described_campaigns
WITH opens AS (
    SELECT contact_id, campaign_id FROM mail_events WHERE event_type = 'opened'
), by_text AS (
    SELECT campaign_id, segment, month FROM described_campaigns WHERE in_report_year
), by_calendar AS (
    SELECT campaign_id, segment, month FROM described_campaigns WHERE year(sent_at) = 2022
), pairs AS (
    SELECT '1_as_reported' AS counting, * FROM opens JOIN by_text USING (campaign_id)
    UNION ALL SELECT '2_campaigns_once', * FROM opens JOIN (SELECT DISTINCT * FROM by_text) USING (campaign_id)
    UNION ALL SELECT DISTINCT '3_opens_once', * FROM opens JOIN by_text USING (campaign_id)
    UNION ALL SELECT DISTINCT '4_calendar_bounds', * FROM opens JOIN by_calendar USING (campaign_id)
), readers AS (
    SELECT segment, counting, contact_id, count(*) AS months_1, count(*) FILTER (total >= 5) AS months_5
    FROM (SELECT segment, counting, contact_id, month, count(*) AS total FROM pairs GROUP BY ALL)
    GROUP BY ALL
)
SELECT segment, counting, count(*) AS contacts_opened, count(*) FILTER (months_1 = 12) AS every_month_1,
       count(*) FILTER (months_5 = 12) AS every_month_5
FROM readers
GROUP BY ALL
