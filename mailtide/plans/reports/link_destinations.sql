WITH clicks AS (
    SELECT *, split_part(split_part(link, '#', 1), '?', 1) AS bare,
           CASE WHEN regexp_matches(bare, '^[hH][tT][tT][pP][sS]?://') THEN bare[instr(bare, '://') + 3:] END AS rest,
           split_part(rest, '/', 1) AS authority
    FROM mail_events WHERE event_type = 'clicked'
)
SELECT translate(authority, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
       rtrim(substr(rest, length(authority) + 1), '/') AS page_path,
       count(*) AS click_rows, count(DISTINCT contact_id) AS clickers, count(DISTINCT campaign_id) AS campaign_count,
       min(event_time) AS first_click, max(event_time) AS last_click
FROM clicks
GROUP BY ALL
