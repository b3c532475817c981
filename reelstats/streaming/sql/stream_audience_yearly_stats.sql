SELECT rating_year, occupation, age_band, avg(rating) AS avg_rating, count(*) AS rating_count
FROM labelled
WHERE rating_year IS NOT NULL
GROUP BY ALL
