SELECT movie_id, rating_sum, rating_count, genre
FROM movie_figures JOIN listed_genres USING (movie_id)
