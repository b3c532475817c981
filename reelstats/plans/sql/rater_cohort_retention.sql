WITH members AS (
    SELECT user_id, min(rating_year) AS cohort_year,
        count(*) OVER (PARTITION BY min(rating_year)) AS cohort_size
    FROM counted WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT cohort_year, rating_year, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) / max(cohort_size) AS retention, avg(rating) AS avg_rating,
    count(*) AS rating_count
FROM counted JOIN members USING (user_id)
WHERE rating_year IS NOT NULL
GROUP BY ALL
