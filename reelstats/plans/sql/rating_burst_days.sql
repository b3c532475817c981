WITH busy_days AS (
    SELECT movie_id, rating_day, count(*) AS day_count, avg(rating) AS day_avg
    FROM counted WHERE movie_id IS NOT NULL AND rating_day IS NOT NULL
    GROUP BY ALL HAVING day_count >= 10
)
SELECT d.*, count(r.rating) AS prior_count, avg(r.rating) AS prior_avg
FROM busy_days d
LEFT JOIN counted r ON r.movie_id = d.movie_id AND d.rating_day - r.rating_day BETWEEN 1 AND 28
GROUP BY d.movie_id, d.rating_day, day_count, day_avg
HAVING 28 * day_count >= 5 * prior_count
