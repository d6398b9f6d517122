-- The events, valid or not, of each listed contact's request for each period.
-- uses: request_grid, answer_events
SELECT * FROM request_grid JOIN answer_events USING (contact_id, start_date, end_date)
