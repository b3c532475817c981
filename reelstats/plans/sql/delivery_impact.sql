SELECT movie_id, count(stored) AS stored_count, avg(stored) AS stored_avg,
    count(delivered) AS delivered_count, avg(delivered) AS delivered_avg,
    avg(coalesce(stored, delivered)) AS merged_avg,
    CASE WHEN min(stored) < max(stored) THEN (delivered_avg - stored_avg)
        / sqrt(var_samp(stored) * (1 / stored_count + 1 / delivered_count)) END AS z_score,
    stored_count < 5 AND count(*) >= 5 AS newly_qualified
FROM (
    SELECT movie_id, rating AS stored FROM counted
    UNION ALL BY NAME
    SELECT movie_id, rating AS delivered FROM accepted_ratings
)
GROUP BY movie_id
HAVING delivered_count > 0
