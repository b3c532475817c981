SELECT line_no, movie_id, title, avg(rating) AS avg_rating, count(*) AS rating_count
FROM movies JOIN counted USING (movie_id)
GROUP BY ALL
