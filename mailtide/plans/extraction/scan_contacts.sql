-- uses: listed_items
SELECT account_id, page_offset, item_index, CAST(item ->> 'id' AS BIGINT) AS contact_id
FROM listed_items WHERE collection = 'contacts' AND contact_id IS NOT NULL
