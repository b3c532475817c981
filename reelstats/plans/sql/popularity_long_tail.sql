SELECT movie_id, rating_count, row_number() OVER leaders AS rank_no,
    CAST(sum(rating_count) OVER leaders AS BIGINT) AS cumulative_count,
    sum(rating_count) OVER leaders / sum(rating_count) OVER () AS cumulative_share
FROM movie_figures
WINDOW leaders AS (ORDER BY rating_count DESC, movie_id)
