WITH RECURSIVE fans AS (
    SELECT movie_id, list(user_id) AS likers FROM links WHERE liked GROUP BY movie_id
),
everyone AS (
    SELECT count(DISTINCT user_id) AS n, greatest(20, n / 1000) AS needed FROM links WHERE liked
),
singles AS (SELECT * FROM fans WHERE len(likers) >= (SELECT needed FROM everyone)),
frequent AS (
    SELECT [movie_id] AS ids, likers FROM singles
    UNION ALL
    SELECT list_append(ids, movie_id), list_intersect(frequent.likers, singles.likers) AS shared
    FROM frequent JOIN singles ON movie_id > ids[-1]
    WHERE len(shared) >= (SELECT needed FROM everyone)
)
SELECT array_to_string(ids, '|') AS movie_ids, CAST(len(ids) AS INTEGER) AS set_size,
    len(likers) AS liker_count, len(likers) / (SELECT n FROM everyone) AS support
FROM frequent
