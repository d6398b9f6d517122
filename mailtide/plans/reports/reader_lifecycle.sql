-- uses: monthly_opens
WITH active AS (
    SELECT contact_id, month, lag(month) OVER (PARTITION BY contact_id ORDER BY month) AS previous
    FROM monthly_opens WHERE month IS NOT NULL
), calendar AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM active
), counted AS (
    SELECT month, count(contact_id) AS active_contacts,
           count(contact_id) FILTER (previous IS NULL) AS new_contacts,
           count(*) FILTER (previous = month - INTERVAL 1 MONTH) AS retained,
           count(*) FILTER (previous < month - INTERVAL 1 MONTH) AS returned
    FROM calendar LEFT JOIN active USING (month) GROUP BY month
)
SELECT *, lag(active_contacts, 1, 0) OVER (ORDER BY month) - retained AS lost FROM counted
