-- The pages below each announced total, with their answers where there are any.
-- uses: listed_accounts, page_answers
SELECT * FROM (
    SELECT collection, account_id, announced, page_size AS page_limit,
           unnest(range(0, announced, page_size)) AS page_offset
    FROM listed_accounts
)
LEFT JOIN page_answers USING (collection, account_id, page_offset, page_limit)
