WITH rated AS (
    SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS movie_mean
    FROM counted WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
),
tastes AS (
    SELECT user_id, genre AS top_genre
    FROM rated JOIN distinct_genres USING (movie_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count,
    avg(rating) AS avg_rating, avg(movie_mean) AS expected_rating, top_genre
FROM rated LEFT JOIN tastes USING (user_id)
GROUP BY ALL
