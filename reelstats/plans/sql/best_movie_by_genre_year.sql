WITH yearly AS (
    SELECT genre, rating_year, movie_id, title, avg(rating) AS avg_rating, count(*) AS rating_count
    FROM counted JOIN distinct_genres USING (movie_id)
    WHERE rating_year IS NOT NULL GROUP BY ALL
),
winners AS (
    SELECT * FROM yearly WHERE rating_count >= 5
    QUALIFY 1 = row_number() OVER (
        PARTITION BY genre, rating_year ORDER BY avg_rating DESC, movie_id
    )
),
contests AS (
    SELECT genre, rating_year, count(*) FILTER (rating_count >= 5) AS qualified_movies
    FROM yearly GROUP BY ALL
)
SELECT * FROM contests LEFT JOIN winners USING (genre, rating_year)
