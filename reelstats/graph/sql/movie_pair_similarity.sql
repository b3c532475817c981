WITH scores AS (
    SELECT *, sqrt(sum(vote * vote) OVER (PARTITION BY movie_id)) AS norm FROM links
)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS common_raters,
    sum(a.vote * b.vote) / nullif(max(a.norm * b.norm), 0) AS cosine
FROM scores a JOIN scores b USING (user_id)
WHERE a.movie_id < b.movie_id
GROUP BY ALL
HAVING count(*) >= 5
