SELECT line_no, movie_id, title, avg_rating, rating_count,
    row_number() OVER (ORDER BY movie_id, line_no) AS rank_no
FROM movies JOIN movie_figures USING (movie_id)
