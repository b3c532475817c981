SELECT movie_id, title, avg_rating, rating_count
FROM movies JOIN movie_figures USING (movie_id)
WHERE rating_count >= 5
ORDER BY avg_rating DESC, movie_id, line_no
LIMIT 1
