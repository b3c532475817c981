SELECT movie_id, gender, sum(rating) AS rating_sum, count(*) AS rating_count
FROM labelled
WHERE movie_id IS NOT NULL
GROUP BY ALL
