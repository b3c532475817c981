SELECT genre,
    CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movie_id) AS INTEGER)
        AS rank_no,
    movie_id, title, avg_rating, rating_count
FROM distinct_genres JOIN movie_figures USING (movie_id)
WHERE rating_count >= 5
QUALIFY rank_no <= 10
