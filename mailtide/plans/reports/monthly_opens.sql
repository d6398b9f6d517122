-- uses: described_campaigns
SELECT contact_id, month, count(*) AS total,
       CAST(total >= 1 AS INT) AS open_1, CAST(total >= 5 AS INT) AS open_5
FROM mail_events JOIN described_campaigns USING (campaign_id)
WHERE event_type = 'opened' AND sent_raw BETWEEN '2022-01-01' AND '2023-03-12'
GROUP BY contact_id, month
ORDER BY contact_id, month NULLS FIRST
