SELECT movie_id, avg_rating, rating_count FROM movie_figures
