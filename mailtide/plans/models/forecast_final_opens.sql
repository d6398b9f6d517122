-- uses: sends
WITH aged AS (
    SELECT campaign_id, (epoch_us(latest) - epoch_us(sent_at)) // 3600000000 AS age,
           CASE WHEN delay // 3600 < 672 THEN delay // 3600 END AS opened_in_hour,
           age < 672 AND opened_in_hour IS NULL AS is_waiting
    FROM (SELECT *, (SELECT max(event_time) FROM mail_events) AS latest FROM sends)
), chances AS (
    SELECT young.age, count(settled.opened_in_hour) / count(*) AS chance
    FROM (SELECT DISTINCT age FROM aged WHERE is_waiting) AS young
    JOIN (FROM aged WHERE age >= 672) AS settled ON coalesce(settled.opened_in_hour, 672) >= young.age
    GROUP BY young.age
)
SELECT campaign_id, count(*) AS sends, count(opened_in_hour) AS opened_sends, count(*) FILTER (is_waiting) AS waiting,
       coalesce(sum(chance) FILTER (is_waiting), 0) AS opens_to_come,
       (opened_sends + opens_to_come) / count(*) AS expected_rate
FROM aged LEFT JOIN chances USING (age)
GROUP BY campaign_id HAVING min(age) < 672
