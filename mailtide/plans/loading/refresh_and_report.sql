-- uses: export_events as mail_events, export_campaigns as campaigns
-- uses: reach_by_segment, loyalty_by_segment
SELECT segment, coalesce(contacts_reached, 0) AS contacts_reached, coalesce(contacts_opened, 0) AS contacts_opened,
       coalesce(every_month_1, 0) AS every_month_1, coalesce(every_month_5, 0) AS every_month_5
FROM reach_by_segment FULL JOIN loyalty_by_segment USING (segment)
