-- DuckDB lowers letter by letter, so the dotted capital I and the final sigma are handled first.
-- uses: sends
WITH written AS (
    SELECT campaign_id,
           unnest(regexp_extract_all(regexp_replace(subject, '(?s)\{\{.*?\}\}', ' ', 'g'), '[\pL\pM]+')) AS word
    FROM campaigns
), words AS (
    SELECT DISTINCT campaign_id,
           lower(regexp_replace(replace(word, 'İ', 'i' || chr(775)), '(\pL\pM*)Σ(\pM*)$', '\1ς\2')) AS word
    FROM written
)
SELECT word, count(DISTINCT campaign_id) AS campaign_count, count(*) AS sends,
       count(*) FILTER (opened) AS opened_sends, opened_sends / count(*) AS open_rate
FROM words JOIN sends USING (campaign_id)
GROUP BY word HAVING campaign_count >= 3
