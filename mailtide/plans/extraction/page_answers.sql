-- The answer of each answered page request.
-- uses: good_responses
SELECT if(source = 'contact_pages', 'contacts', 'campaigns') AS collection, account_id, page_offset, page_limit,
       max(response_id) AS response_id, arg_max(body, response_id) AS body
FROM good_responses WHERE source <> 'stats_responses'
GROUP BY ALL
