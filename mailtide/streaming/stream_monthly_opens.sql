-- uses: monthly_opens
SELECT * FROM monthly_opens
