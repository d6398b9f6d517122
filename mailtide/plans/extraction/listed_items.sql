-- Each item of the answered expected pages.
-- uses: expected_pages
SELECT collection, account_id, page_offset, response_id,
       CAST(unnest(range(len(items))) AS INT) AS item_index, unnest(items) AS item
FROM (SELECT *, CAST(json_extract(body, '$.' || collection) AS JSON[]) AS items FROM expected_pages)
