WITH likes AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS fans FROM links WHERE liked
),
neighbours AS (
    SELECT a.movie_id, b.movie_id AS neighbour, count(*) / (a.fans + b.fans - count(*)) AS overlap
    FROM likes a JOIN likes b USING (user_id)
    WHERE a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.fans, b.fans
    HAVING count(*) >= 2
    QUALIFY row_number() OVER (PARTITION BY a.movie_id ORDER BY overlap DESC, neighbour) <= 10
),
suggestions AS (
    SELECT user_id, neighbour AS movie_id, count(*) AS votes
    FROM likes JOIN neighbours USING (movie_id)
    GROUP BY user_id, neighbour
)
SELECT user_id,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, movie_id) AS INTEGER)
        AS rank_no,
    movie_id, votes
FROM suggestions ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank_no <= 5
