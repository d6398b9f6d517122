-- uses: expected_pages
SELECT collection, account_id, page_offset,
       if(collection = 'contacts', 'contacts?limit=1000', 'emailCampaigns?status=sent&limit=100')
           || '&offset=' || page_offset AS endpoint,
       response_id IS NOT NULL AS answered
FROM expected_pages
