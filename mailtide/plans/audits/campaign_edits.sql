-- uses: campaign_sightings
WITH versions AS (
    SELECT campaign_id, name, sent_raw, subject, test_sent, campaign_type, status, count(*) AS sightings,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, max([response_id, item_index]) AS place
    FROM campaign_sightings GROUP BY ALL
), latest AS (
    SELECT * FROM versions QUALIFY place = max(place) OVER (PARTITION BY campaign_id)
)
SELECT earlier.* EXCLUDE (place),
       concat_ws(',', if(earlier.name <> latest.name, 'name', NULL),
                      if(earlier.sent_raw <> latest.sent_raw, 'sent_raw', NULL),
                      if(earlier.subject <> latest.subject, 'subject', NULL),
                      if(earlier.test_sent IS DISTINCT FROM latest.test_sent, 'test_sent', NULL),
                      if(earlier.campaign_type <> latest.campaign_type, 'campaign_type', NULL),
                      if(earlier.status <> latest.status, 'status', NULL)) AS changed_columns
FROM versions AS earlier JOIN latest USING (campaign_id)
WHERE earlier.place < latest.place
