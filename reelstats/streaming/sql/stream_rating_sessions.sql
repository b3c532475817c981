WITH marked AS (
    SELECT user_id, ts, rating, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause
    FROM counted WHERE user_id IS NOT NULL AND rating_day IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS session_no
    FROM marked
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, avg(rating) AS avg_rating,
    count(*) AS rating_count
FROM numbered
GROUP BY user_id, session_no
