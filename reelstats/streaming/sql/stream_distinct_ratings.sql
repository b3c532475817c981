SELECT DISTINCT user_id, movie_id, rating, ts
FROM counted
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_day IS NOT NULL
