SELECT movie_id, count(*) FILTER (is_stored) AS stored_count,
    count(*) FILTER (NOT is_stored) AS added_count, count(*) AS rating_count,
    avg(rating) AS avg_rating
FROM (
    SELECT movie_id, rating, true AS is_stored FROM counted WHERE movie_id IS NOT NULL
    UNION ALL
    SELECT movie_id, rating, false FROM accepted_ratings
)
GROUP BY movie_id
