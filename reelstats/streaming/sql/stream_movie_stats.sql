SELECT movie_id, title, avg_rating, rating_count,
    rating_count >= 5
        AND row_number() OVER (ORDER BY rating_count < 5, avg_rating DESC, movie_id) = 1 AS is_best
FROM current_movies JOIN movie_figures USING (movie_id)
