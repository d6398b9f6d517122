-- uses: answer_events
SELECT contact_id, campaign_id, event_count, event_time, link, event_type FROM answer_events WHERE reason IS NULL
