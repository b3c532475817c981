WITH steps AS (
    SELECT lag(rating) OVER pair AS from_rating, rating AS to_rating, ts - lag(ts) OVER pair AS gap
    FROM (
        SELECT DISTINCT user_id, movie_id, rating, ts FROM counted
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_day IS NOT NULL
    )
    WINDOW pair AS (PARTITION BY user_id, movie_id ORDER BY ts, rating)
)
SELECT from_rating, to_rating, count(*) AS transition_count, avg(gap) / 86400 AS avg_gap_days
FROM steps
WHERE from_rating IS NOT NULL
GROUP BY ALL
