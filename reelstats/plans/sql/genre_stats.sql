SELECT genre, avg(rating) AS avg_rating, count(*) AS rating_count,
    CAST(row_number() OVER (ORDER BY avg(rating) DESC, genre) AS INTEGER) AS rank_no
FROM counted JOIN listed_genres USING (movie_id)
GROUP BY genre
