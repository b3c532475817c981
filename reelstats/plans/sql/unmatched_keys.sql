SELECT kind, missing_id, count(*) AS row_count
FROM (
    SELECT 'movie' AS kind, movie_id AS missing_id FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL
    SELECT 'user', user_id FROM ratings ANTI JOIN users USING (user_id)
    UNION ALL
    SELECT 'occupation', occupation_id
    FROM current_users ANTI JOIN occupations USING (occupation_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
