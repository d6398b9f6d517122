SELECT click.contact_id, click.campaign_id, click.event_time AS click_time, click.link,
       max(seen.event_time) AS open_time, nullif(count(DISTINCT seen.event_time), 0) AS open_number,
       (epoch_us(click_time) - epoch_us(open_time)) // 1000000 AS seconds_since_open
FROM (SELECT * FROM mail_events WHERE event_type = 'clicked') AS click
LEFT JOIN (SELECT * FROM mail_events WHERE event_type = 'opened') AS seen
    ON seen.contact_id = click.contact_id AND seen.campaign_id = click.campaign_id
    AND seen.event_time <= click.event_time
GROUP BY click.contact_id, click.campaign_id, click.event_time, click.link
