SELECT *, row_number() OVER (ORDER BY score DESC, movie_id) AS rank_no
FROM (
    SELECT movie_id, title, avg_rating, rating_count,
        (rating_sum + 5 * (sum(rating_sum) OVER () / sum(rating_count) OVER ()))
            / (rating_count + 5) AS score
    FROM current_movies JOIN movie_figures USING (movie_id)
)
