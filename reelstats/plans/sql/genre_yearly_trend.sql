WITH yearly AS (
    SELECT genre, rating_year, avg(rating) AS avg_rating, count(*) AS rating_count
    FROM counted JOIN listed_genres USING (movie_id)
    WHERE rating_year IS NOT NULL GROUP BY ALL
)
SELECT y.*, y.rating_count / sum(y.rating_count) OVER (PARTITION BY y.rating_year) AS year_share,
    earlier.avg_rating AS previous_avg
FROM yearly y
LEFT JOIN yearly earlier ON earlier.genre = y.genre AND earlier.rating_year = y.rating_year - 1
