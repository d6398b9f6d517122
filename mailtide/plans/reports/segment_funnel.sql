-- uses: described_campaigns, sends
SELECT segment, count(DISTINCT contact_id) AS contacts_reached,
       count(DISTINCT contact_id) FILTER (opened_at IS NOT NULL) AS contacts_opened,
       count(DISTINCT contact_id) FILTER (last_click >= opened_at) AS contacts_clicked,
       contacts_opened / contacts_reached AS open_share,
       contacts_clicked / contacts_reached AS click_share
FROM sends JOIN described_campaigns USING (campaign_id)
WHERE in_report_year
GROUP BY segment
