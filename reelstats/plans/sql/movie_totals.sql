SELECT movie_id, rating_sum, rating_count FROM movie_figures
