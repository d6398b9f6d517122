-- uses: scan_contacts, sends
SELECT account_id, count(DISTINCT contact_id) AS contacts_listed,
       count(DISTINCT contact_id) FILTER (sent_at IS NOT NULL) AS contacts_reached,
       count(DISTINCT contact_id) FILTER (opened) AS contacts_opened,
       count(DISTINCT contact_id) FILTER (clicked) AS contacts_clicked,
       count(sent_at) AS sends, avg(CAST(opened AS INT)) AS open_rate
FROM (SELECT DISTINCT account_id, contact_id FROM scan_contacts) LEFT JOIN sends USING (contact_id)
GROUP BY account_id
