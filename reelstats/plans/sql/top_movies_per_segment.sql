SELECT dimension, segment,
    CAST(row_number() OVER (PARTITION BY dimension, segment ORDER BY avg(rating) DESC, movie_id)
        AS INTEGER) AS rank_no,
    movie_id, title, avg(rating) AS avg_rating, count(*) AS rating_count
FROM segmented JOIN current_movies USING (movie_id)
GROUP BY dimension, segment, movie_id, title
HAVING count(*) >= 5
QUALIFY rank_no <= 10
