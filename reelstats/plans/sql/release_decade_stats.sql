SELECT CASE WHEN regexp_matches(title, '\([0-9]{4}\) *$')
        THEN left(right(rtrim(title, ' '), 5), 3) || '0s' ELSE 'Unknown' END AS decade,
    count(DISTINCT movie_id) AS movie_count, avg(rating) AS avg_rating, count(*) AS rating_count
FROM counted JOIN current_movies USING (movie_id)
GROUP BY ALL
