-- uses: requested_events
SELECT contact_id, campaign_id, event_count, event_time, link, event_type FROM requested_events WHERE reason IS NULL
