WITH numbered AS (SELECT *, row_number() OVER () AS rating_no FROM counted),
matched AS (
    SELECT rating, age, occupation_id
    FROM numbered r LEFT JOIN user_versions v ON r.user_id = v.user_id AND valid_from <= ts
    QUALIFY row_number() OVER (PARTITION BY rating_no ORDER BY valid_from DESC, line_no DESC) = 1
)
SELECT coalesce(age_band, 'Unknown') AS age_band, coalesce(occupation, 'Unknown') AS occupation,
    avg(rating) AS avg_rating, count(*) AS rating_count
FROM matched
LEFT JOIN age_bands ON age BETWEEN from_age AND to_age
LEFT JOIN current_occupations USING (occupation_id)
GROUP BY ALL
