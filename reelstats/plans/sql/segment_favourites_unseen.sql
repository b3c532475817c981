WITH members AS (
    SELECT user_id, coalesce(gender, 'Unknown') AS gender, coalesce(age_band, 'Unknown') AS age_band
    FROM current_users
),
favourites AS (
    SELECT gender, age_band, movie_id, avg(rating) AS segment_avg
    FROM counted JOIN members USING (user_id) JOIN current_movies USING (movie_id)
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT user_id,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY segment_avg DESC, movie_id) AS INTEGER)
        AS rank_no,
    movie_id, segment_avg
FROM members JOIN favourites USING (gender, age_band) ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank_no <= 3
