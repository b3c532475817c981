WITH stats AS (
    SELECT movie_id, title, avg_rating, rating_count
    FROM current_movies JOIN movie_figures USING (movie_id) WHERE rating_count >= 5
),
pooled AS (
    SELECT sum((rating - avg_rating) ^ 2) / (count(*) - count(DISTINCT movie_id))
    FROM counted JOIN stats USING (movie_id)
)
SELECT *, avg_rating - 1.96 * sqrt((FROM pooled) / rating_count) AS lower_bound,
    avg_rating + 1.96 * sqrt((FROM pooled) / rating_count) AS upper_bound
FROM stats
QUALIFY upper_bound >= max(lower_bound) OVER ()
