SELECT movie_id, count(*) AS voter_count, avg(rating) AS avg_vote
FROM (
    SELECT * FROM counted WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC
    )
)
GROUP BY movie_id
