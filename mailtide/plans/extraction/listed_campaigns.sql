-- Each listed campaign with the required fields that it lacks.
-- uses: listed_items
SELECT response_id, item_index, account_id, CAST(item ->> 'id' AS BIGINT) AS campaign_id, item ->> 'name' AS name,
       item ->> 'sentDate' AS sent_raw, item ->> 'subject' AS subject,
       CAST(item ->> 'testSent' AS BOOLEAN) AS test_sent, item ->> 'type' AS campaign_type, item ->> 'status' AS status,
       [field FOR field IN ['id', 'name', 'sentDate', 'subject', 'type', 'status'] IF (item ->> field) IS NULL]
           AS missing
FROM listed_items WHERE collection = 'campaigns'
