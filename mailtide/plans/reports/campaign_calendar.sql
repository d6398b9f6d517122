-- uses: described_campaigns
SELECT campaign_id, sent_raw, sent_at, month AS send_month, segment, in_report_year AS in_text_range,
       coalesce(year(sent_at) = 2022, false) AS in_calendar_range
FROM described_campaigns
