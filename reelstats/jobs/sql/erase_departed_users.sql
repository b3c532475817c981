WITH marked AS (
    SELECT movie_id, rating,
        EXISTS (SELECT 1 FROM users u WHERE u.user_id = c.user_id)
            AND NOT EXISTS (SELECT 1 FROM parsed_users p WHERE p.user_id = c.user_id) AS erased
    FROM counted c WHERE movie_id IS NOT NULL
)
SELECT movie_id, count(*) FILTER (erased) AS erased_count,
    count(*) FILTER (NOT erased) AS rating_count, avg(rating) FILTER (NOT erased) AS avg_rating
FROM marked GROUP BY movie_id
