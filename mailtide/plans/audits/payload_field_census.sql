-- uses: good_responses
WITH RECURSIVE nodes AS (
    SELECT source, response_id, CAST(NULL AS VARCHAR) AS path, CAST(body AS JSON) AS node, false AS is_field
    FROM good_responses
    UNION ALL
    SELECT source, response_id, concat_ws('.', path, child['key']), child['value'], child['key'] IS NOT NULL
    FROM (
        SELECT source, response_id, path,
               unnest(CASE json_type(node)
                          WHEN 'OBJECT' THEN map_entries(CAST(node AS MAP(VARCHAR, JSON)))
                          WHEN 'ARRAY' THEN [{'key': NULL, 'value': item} FOR item IN CAST(node AS JSON[])]
                      END) AS child
        FROM nodes
    )
)
SELECT source, path, count(*) AS occurrences,
       count(*) FILTER (coalesce(json_type(node), 'NULL') = 'NULL') AS "nulls",
       count(DISTINCT response_id) AS responses
FROM nodes WHERE is_field
GROUP BY ALL
