WITH analyses AS (
    SELECT unnest(['movie', 'genre', 'gender', 'age', 'occupation', 'year']) AS analysis
),
fates AS (
    SELECT analysis, CASE
        WHEN isfinite(rating) IS NOT TRUE OR (analysis = 'year' AND rating_year IS NULL)
            THEN 'unusable'
        WHEN analysis NOT IN ('occupation', 'year') AND m.line_no IS NULL THEN 'unknown_movie'
        WHEN analysis = 'gender' AND (gender IN ('F', 'M')) IS NOT TRUE THEN 'hidden'
        WHEN analysis = 'age' AND age IS NULL THEN 'hidden'
        ELSE 'shown' END AS fate
    FROM (SELECT *, unnest((SELECT list(analysis) FROM analyses)) AS analysis FROM dated_ratings)
    LEFT JOIN current_movies m USING (movie_id)
    LEFT JOIN current_users USING (user_id)
)
SELECT analysis, count(*) FILTER (fate = 'unusable') AS unusable,
    count(*) FILTER (fate = 'unknown_movie') AS unknown_movie,
    count(*) FILTER (fate = 'hidden') AS hidden, count(*) FILTER (fate = 'shown') AS shown
FROM analyses LEFT JOIN fates USING (analysis)
GROUP BY analysis
