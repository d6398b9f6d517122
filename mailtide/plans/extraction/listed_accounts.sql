-- Every account of both page logs, with the total that its probe announced.
-- uses: page_answers
SELECT collection, account_id, page_size, response_id IS NOT NULL AS probed,
       CAST(body ->> 'count' AS BIGINT) AS announced
FROM (
    SELECT 'contacts' AS collection, account_id, 1000 AS page_size FROM contact_pages
    UNION SELECT 'campaigns', account_id, 100 FROM campaign_pages
)
LEFT JOIN (SELECT * FROM page_answers WHERE page_offset = 0 AND page_limit = 1) USING (collection, account_id)
