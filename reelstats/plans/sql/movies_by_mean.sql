SELECT movie_id, avg_rating, rating_count,
    row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS rank_no
FROM movie_figures
