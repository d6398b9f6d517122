-- Every delivery, open and clicked link of every answer, with the reason if it is invalid.
-- uses: stats_answers
WITH arrays AS (
    SELECT * EXCLUDE (body), CAST(json_extract(body, '$.' || event_type) AS JSON[]) AS items
    FROM (SELECT *, unnest(['delivered', 'opened', 'clicked']) AS event_type FROM stats_answers)
), elements AS (
    SELECT * EXCLUDE (items), CAST(unnest(range(len(items))) AS INT) AS item_index, unnest(items) AS item FROM arrays
), leaves AS (
    SELECT *, CAST(NULL AS INT) AS link_index, item AS leaf FROM elements WHERE event_type <> 'clicked'
    UNION ALL
    SELECT * EXCLUDE (links), CAST(unnest(range(len(links))) AS INT), unnest(links)
    FROM (SELECT *, CAST(item -> 'links' AS JSON[]) AS links FROM elements WHERE event_type = 'clicked')
)
SELECT * EXCLUDE (item, leaf), CAST(item ->> 'campaignId' AS BIGINT) AS campaign_id,
       CASE WHEN event_type <> 'delivered' THEN nullif(CAST(leaf ->> 'count' AS BIGINT), 0) END AS event_count,
       CASE WHEN event_type = 'clicked' THEN nullif(leaf ->> 'url', '') END AS link,
       leaf ->> 'eventTime' AS time_raw,
       regexp_extract(
           time_raw,
           '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?)'
               || '(?:Z|([+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00)))?)?$',
           ['day', 'clock', 'zone']) AS iso,
       CASE WHEN iso['day'] >= '0001' THEN TRY_CAST(trim(iso['day'] || ' ' || iso['clock']) AS TIMESTAMP) END
           - CAST(if(iso['zone'] = '', '00:00', ltrim(iso['zone'], '+')) || ':00' AS INTERVAL) AS event_time,
       CASE WHEN campaign_id IS NULL THEN 'missing_campaign_id'
            WHEN time_raw IS NULL THEN 'missing_time'
            WHEN event_time IS NULL THEN 'unreadable_time' END AS reason
FROM leaves
