WITH dated AS (
    SELECT * FROM counted SEMI JOIN movies USING (movie_id) WHERE rating_year IS NOT NULL
),
trials AS (
    SELECT rating_year, unnest([1, 5, 25, 125]) AS min_count
    FROM (SELECT DISTINCT rating_year FROM dated)
),
qualified AS (
    SELECT t.rating_year, min_count, movie_id, sum(rating) / count(*) AS mean
    FROM trials t JOIN dated d ON d.rating_year < t.rating_year
    GROUP BY t.rating_year, min_count, movie_id HAVING count(*) >= min_count
),
picks AS (
    SELECT *, count(*) OVER (PARTITION BY rating_year, min_count) AS movies FROM qualified
    QUALIFY row_number() OVER (
        PARTITION BY rating_year, min_count ORDER BY mean DESC, movie_id
    ) <= 10
)
SELECT rating_year, min_count, coalesce(max(movies), 0) AS qualified_movies,
    count(rating) AS later_count, avg(rating) AS later_avg,
    avg(mean) FILTER (rating IS NOT NULL) AS expected_avg
FROM trials
LEFT JOIN picks USING (rating_year, min_count)
LEFT JOIN dated USING (rating_year, movie_id)
GROUP BY rating_year, min_count
