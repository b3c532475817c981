SELECT a.genre AS genre_a, b.genre AS genre_b, count(DISTINCT movie_id) AS movie_count,
    avg(rating) AS avg_rating, count(*) AS rating_count
FROM counted JOIN distinct_genres a USING (movie_id) JOIN distinct_genres b USING (movie_id)
WHERE a.genre < b.genre
GROUP BY ALL
