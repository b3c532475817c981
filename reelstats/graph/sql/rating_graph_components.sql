WITH RECURSIVE steps AS (
    SELECT DISTINCT a.movie_id, b.movie_id AS next_id FROM links a JOIN links b USING (user_id)
),
-- Spread out from every movie that shares no rater with a lower one.
reached AS (
    SELECT movie_id, movie_id AS origin FROM steps GROUP BY movie_id HAVING min(next_id) = movie_id
    UNION
    SELECT next_id, origin FROM reached JOIN steps USING (movie_id)
),
members AS (SELECT movie_id, min(origin) AS component_id FROM reached GROUP BY movie_id),
sizes AS (
    SELECT component_id, count(DISTINCT movie_id) AS movie_count,
        count(DISTINCT user_id) AS user_count
    FROM links JOIN members USING (movie_id) GROUP BY component_id
)
SELECT * FROM members JOIN sizes USING (component_id)
