-- uses: scan_contacts
SELECT contact_id, period.start_date, period.end_date,
       format('contacts/{}/campaignStats?startDate={}&endDate={}', contact_id, period.start_date, period.end_date)
           AS endpoint
FROM (SELECT contact_id, unnest((SELECT list(extract_periods) FROM extract_periods)) AS period FROM scan_contacts)
