SELECT movie_id, avg_rating, rating_count, printf('%.2f', avg_rating) AS printed FROM movie_figures
