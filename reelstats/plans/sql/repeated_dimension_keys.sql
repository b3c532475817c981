SELECT source, key_id, count(*) AS row_count, count(DISTINCT content) AS version_count,
    min(line_no) AS first_line_no, max(line_no) AS winning_line_no
FROM (
    SELECT 'movies' AS source, movie_id AS key_id, line_no, [title, genres] AS content FROM movies
    UNION ALL
    SELECT 'users', user_id, line_no, [gender, age::TEXT, occupation_id::TEXT, zip_code] FROM users
    UNION ALL
    SELECT 'occupations', occupation_id, line_no, [occupation] FROM occupations
)
WHERE key_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
