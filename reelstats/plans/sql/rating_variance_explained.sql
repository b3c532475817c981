WITH factors AS (SELECT ['movie', 'genres', 'gender', 'age_band', 'occupation', 'year'] AS names),
grouped AS (
    SELECT rating, unnest(names) AS factor,
        unnest([movie_id::VARCHAR, coalesce(genres, 'Unknown'), gender, age_band, occupation,
            rating_year::VARCHAR]) AS label
    FROM labelled LEFT JOIN current_movies USING (movie_id), factors
),
compared AS (
    SELECT *, avg(rating) OVER (PARTITION BY factor, label) AS group_mean,
        avg(rating) OVER (PARTITION BY factor) AS mean,
        dense_rank() OVER (PARTITION BY factor ORDER BY label) AS group_no
    FROM grouped
)
SELECT factor, coalesce(max(group_no), 0) AS group_count, count(rating) AS rating_count,
    CASE WHEN min(rating) < max(rating)
        THEN sum((group_mean - mean) ^ 2) / sum((rating - mean) ^ 2) END AS explained_share
FROM (SELECT unnest(names) AS factor FROM factors) LEFT JOIN compared USING (factor)
GROUP BY factor
