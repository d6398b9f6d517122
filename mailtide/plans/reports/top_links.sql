WITH clicks AS (
    SELECT *, count(DISTINCT contact_id) OVER (PARTITION BY campaign_id) AS all_clickers
    FROM mail_events WHERE event_type = 'clicked' AND link <> ''
), links AS (
    SELECT campaign_id, link, all_clickers, count(DISTINCT contact_id) AS clickers,
           CAST(sum(coalesce(event_count, 1)) AS BIGINT) AS click_total
    FROM clicks GROUP BY ALL
)
SELECT campaign_id,
       CAST(row_number() OVER (PARTITION BY campaign_id ORDER BY clickers DESC, click_total DESC, link) AS INT)
           AS link_rank,
       link, clickers, click_total, clickers / all_clickers AS clicker_share
FROM links
QUALIFY link_rank <= 3
