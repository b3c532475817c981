SELECT movie_id, dimension, segment, avg(rating) AS avg_rating, count(*) AS rating_count
FROM segmented
GROUP BY ALL
