SELECT line_no, movie_id, title, rating_sum, rating_count
FROM movies JOIN movie_figures USING (movie_id)
