WITH sides AS (
    SELECT movie_id, gender, count(*) AS n, avg(rating) AS mean, var_samp(rating) AS variance,
        min(rating) = max(rating) AS all_equal
    FROM labelled GROUP BY ALL HAVING n >= 5
)
SELECT movie_id, title, f.n AS f_count, m.n AS m_count, f.mean - m.mean AS gap,
    sqrt(f.variance / f.n + m.variance / m.n) AS std_error,
    CASE WHEN NOT (f.all_equal AND m.all_equal) THEN gap / std_error END AS t_value
FROM current_movies JOIN sides f USING (movie_id) JOIN sides m USING (movie_id)
WHERE f.gender = 'F' AND m.gender = 'M'
