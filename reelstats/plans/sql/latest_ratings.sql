SELECT user_id, movie_id, rating, ts, count(*) OVER (PARTITION BY user_id, movie_id) AS times_rated
FROM counted
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC
)
