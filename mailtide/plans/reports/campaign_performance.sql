-- uses: sends
SELECT campaign_id, name, count(contact_id) AS recipients,
       count(*) FILTER (opened) AS openers, count(*) FILTER (clicked) AS clickers,
       openers / nullif(recipients, 0) AS open_rate, clickers / nullif(recipients, 0) AS click_rate,
       count(*) FILTER (opened AND clicked) / nullif(openers, 0) AS click_to_open
FROM (SELECT campaign_id, min(name) AS name FROM campaigns GROUP BY ALL) LEFT JOIN sends USING (campaign_id)
GROUP BY campaign_id, name
