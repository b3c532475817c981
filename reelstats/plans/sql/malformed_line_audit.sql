WITH checked AS (
    SELECT 'rating_lines' AS source, line_no, 4 AS expected, CASE
        WHEN user_id IS NULL THEN 'user_id' WHEN movie_id IS NULL THEN 'movie_id'
        WHEN rating IS NULL THEN 'rating' WHEN ts IS NULL THEN 'ts' END AS unparsed
    FROM parsed_ratings
    UNION ALL
    SELECT 'movie_lines', line_no, 3, CASE WHEN movie_id IS NULL THEN 'movie_id' END
    FROM parsed_movies
    UNION ALL
    SELECT 'user_lines', line_no, 5, CASE WHEN user_id IS NULL THEN 'user_id'
        WHEN age IS NULL THEN 'age' WHEN occupation_id IS NULL THEN 'occupation_id' END
    FROM parsed_users
    UNION ALL
    SELECT 'occupation_lines', line_no, 2, CASE WHEN occupation_id IS NULL THEN 'occupation_id' END
    FROM parsed_occupations
)
SELECT source, line_no, field_count,
    CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
        WHEN field_count < expected THEN 'too_few_fields'
        WHEN field_count > expected THEN 'too_many_fields'
        WHEN unparsed IS NOT NULL THEN 'bad_number' END AS reason,
    CASE WHEN reason = 'bad_number' THEN unparsed END AS bad_field
FROM split_lines JOIN checked USING (source, line_no)
WHERE reason IS NOT NULL
