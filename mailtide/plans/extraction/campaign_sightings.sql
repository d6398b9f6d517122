-- Each complete campaign in any good page, probes and superseded pages included.
-- uses: good_responses
WITH items AS (
    SELECT response_id, fetched_at, unnest(range(len(items))) AS item_index, unnest(items) AS item
    FROM (SELECT *, CAST(body -> 'campaigns' AS JSON[]) AS items FROM good_responses WHERE source = 'campaign_pages')
)
SELECT CAST(item ->> 'id' AS BIGINT) AS campaign_id, item ->> 'name' AS name, item ->> 'sentDate' AS sent_raw,
       item ->> 'subject' AS subject, CAST(item ->> 'testSent' AS BOOLEAN) AS test_sent,
       item ->> 'type' AS campaign_type, item ->> 'status' AS status, response_id, item_index, fetched_at
FROM items
WHERE campaign_id IS NOT NULL AND (name || sent_raw || subject || campaign_type || status) IS NOT NULL
