WITH stored AS (
    SELECT movie_id, coalesce(title, '') AS title, coalesce(genres, '') AS genres
    FROM current_movies
)
SELECT movie_id, coalesce(d.title, s.title) AS title, coalesce(d.genres, s.genres) AS genres,
    CASE WHEN s.title IS NULL THEN 'inserted' WHEN d.title IS NULL THEN 'kept'
        WHEN d.title = s.title AND d.genres = s.genres THEN 'unchanged'
        ELSE 'updated' END AS outcome
FROM stored s FULL JOIN (SELECT * FROM accepted_movies WHERE is_current) d USING (movie_id)
