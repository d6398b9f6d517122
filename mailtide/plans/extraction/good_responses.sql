-- Each good response of the three logs, once.
SELECT DISTINCT * FROM (
    SELECT 'contact_pages' AS source, * FROM contact_pages
    UNION ALL BY NAME SELECT 'campaign_pages' AS source, * FROM campaign_pages
    UNION ALL BY NAME SELECT 'stats_responses' AS source, * FROM stats_responses
)
WHERE http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
    -- DuckDB's parser lets trailing commas, NaN and Infinity pass.
    AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
