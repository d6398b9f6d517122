-- uses: answer_events
SELECT response_id, event_type, item_index, link_index, contact_id, campaign_id, time_raw, reason
FROM answer_events WHERE reason IS NOT NULL
