SELECT movie_id, bool_or(gender = 'Unknown') AS has_unknown,
    avg(rating) FILTER (gender = 'Unknown') AS avg_rating,
    count(*) FILTER (gender = 'Unknown') AS rating_count
FROM labelled
WHERE movie_id IS NOT NULL
GROUP BY movie_id
