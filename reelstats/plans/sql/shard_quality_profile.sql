SELECT shard, count(*) AS row_count, count(*) - count(user_id) AS null_users,
    count(*) - count(movie_id) AS null_movies,
    count(*) FILTER (isfinite(rating) IS NOT TRUE) AS unusable_ratings,
    count(*) FILTER (isfinite(rating) AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5))
        AS off_scale_ratings,
    count(*) - count(rating_day) AS unusable_ts,
    count(*) - count(DISTINCT (user_id, movie_id, rating, ts)) AS repeated_rows,
    count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS movie_count
FROM dated_ratings
GROUP BY shard
