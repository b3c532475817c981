WITH monthly AS (
    SELECT movie_id, rating, CAST(date_trunc('month', rating_day) AS DATE) AS month_start
    FROM counted WHERE rating_day IS NOT NULL
),
seen AS (
    SELECT movie_id, m.month_start, rating, date_diff('month', r.month_start, m.month_start) AS age
    FROM (SELECT DISTINCT movie_id, month_start FROM monthly) m JOIN monthly r USING (movie_id)
    WHERE r.month_start <= m.month_start
)
SELECT movie_id, month_start,
    avg(rating) FILTER (age = 0) AS avg_rating, count(*) FILTER (age = 0) AS rating_count,
    avg(rating) AS running_avg, count(*) AS running_count,
    avg(rating) FILTER (age < 12) AS trailing_avg, count(*) FILTER (age < 12) AS trailing_count
FROM seen
GROUP BY ALL
