-- uses: listed_accounts, expected_pages, listed_items
WITH paged AS (
    SELECT collection, account_id, count(*) AS expected, count(response_id) AS answered,
           bool_or(CAST(body ->> 'count' AS BIGINT) <> announced) AS changed
    FROM expected_pages GROUP BY ALL
), listed AS (
    SELECT collection, account_id, count(*) AS items, count(DISTINCT item ->> 'id') AS ids
    FROM listed_items GROUP BY ALL
)
SELECT collection, account_id, announced, coalesce(expected, 0) AS pages_expected,
       coalesce(answered, 0) AS pages_answered, coalesce(items, 0) AS listed_items, coalesce(ids, 0) AS distinct_ids,
       coalesce(changed, false) AS total_changed,
       coalesce(announced = coalesce(items, 0) AND announced = distinct_ids, false) AS complete
FROM listed_accounts LEFT JOIN paged USING (collection, account_id) LEFT JOIN listed USING (collection, account_id)
