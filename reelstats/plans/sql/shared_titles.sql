WITH titled AS (
    SELECT movie_id, title, regexp_extract_all(lower(title), '[^" ]+') AS words FROM current_movies
)
SELECT movie_id, title, avg_rating, coalesce(f.rating_count, 0) AS rating_count,
    sum(rating_sum) OVER namesakes / sum(f.rating_count) OVER namesakes AS combined_avg,
    CAST(coalesce(sum(f.rating_count) OVER namesakes, 0) AS BIGINT) AS combined_count,
    count(*) OVER namesakes AS id_count
FROM titled LEFT JOIN movie_figures f USING (movie_id)
WHERE len(words) > 0
WINDOW namesakes AS (PARTITION BY words)
QUALIFY id_count > 1
