-- uses: campaign_sightings
SELECT * EXCLUDE (item_index, fetched_at) FROM campaign_sightings
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY response_id DESC, item_index DESC) = 1
