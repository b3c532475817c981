SELECT genre, rating_day, avg(rating) AS avg_rating, count(*) AS rating_count
FROM counted JOIN listed_genres USING (movie_id)
WHERE rating_day IS NOT NULL
GROUP BY ALL
