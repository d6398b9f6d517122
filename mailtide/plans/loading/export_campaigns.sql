-- uses: scan_campaigns
SELECT * FROM scan_campaigns
