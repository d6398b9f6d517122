-- uses: described_campaigns
WITH failures AS (
    SELECT 'repeated_row' AS check_name, contact_id
    FROM (FROM mail_events EXCEPT ALL SELECT DISTINCT * FROM mail_events)
    UNION ALL
    SELECT 'unknown_campaign', contact_id FROM mail_events ANTI JOIN campaigns USING (campaign_id)
    UNION ALL
    SELECT 'repeated_campaign', contact_id FROM mail_events
    WHERE campaign_id IN (SELECT campaign_id FROM campaigns GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'before_send', contact_id FROM mail_events
    WHERE event_time < (SELECT min(sent_at) FROM described_campaigns WHERE campaign_id = mail_events.campaign_id)
    UNION ALL
    SELECT 'open_without_delivery', contact_id FROM mail_events
    ANTI JOIN (FROM mail_events WHERE event_type = 'delivered') USING (contact_id, campaign_id)
    WHERE event_type = 'opened'
    UNION ALL
    SELECT 'click_without_open', contact_id FROM mail_events
    ANTI JOIN (FROM mail_events WHERE event_type = 'opened') USING (contact_id, campaign_id)
    WHERE event_type = 'clicked'
    UNION ALL
    SELECT 'click_without_link', contact_id FROM mail_events WHERE event_type = 'clicked' AND coalesce(link, '') = ''
    UNION ALL
    SELECT unnest(['repeated_row', 'unknown_campaign', 'repeated_campaign', 'before_send', 'open_without_delivery',
                   'click_without_open', 'click_without_link']), NULL
)
SELECT check_name, count(contact_id) AS bad_rows, count(DISTINCT contact_id) AS contacts FROM failures GROUP BY ALL
