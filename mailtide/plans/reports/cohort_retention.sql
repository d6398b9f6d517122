-- uses: monthly_opens
WITH active AS (
    SELECT contact_id, month, min(month) OVER (PARTITION BY contact_id) AS cohort_month,
           date_diff('month', cohort_month, month) AS months_since
    FROM monthly_opens WHERE month IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT contact_id) AS cohort_size,
           date_diff('month', cohort_month, (SELECT max(month) FROM active)) AS age
    FROM active GROUP BY cohort_month
), grid AS (
    SELECT cohort_month, cohort_size, CAST(unnest(range(age + 1)) AS INT) AS months_since FROM cohorts
)
SELECT cohort_month, months_since, cohort_size, count(contact_id) AS active_contacts,
       active_contacts / cohort_size AS retention
FROM grid LEFT JOIN active USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
