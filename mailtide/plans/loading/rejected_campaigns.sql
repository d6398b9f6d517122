-- uses: listed_campaigns
SELECT response_id, item_index, account_id, campaign_id, array_to_string(missing, ',') AS missing_fields
FROM listed_campaigns WHERE len(missing) > 0
