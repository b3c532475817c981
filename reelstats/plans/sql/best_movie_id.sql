SELECT movie_id, avg_rating, rating_count
FROM movie_figures
WHERE rating_count >= 5
ORDER BY avg_rating DESC, movie_id
LIMIT 1
