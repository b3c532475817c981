SELECT rating_year, avg(rating) AS avg_rating, count(*) AS rating_count
FROM counted
WHERE rating_year IS NOT NULL
GROUP BY rating_year
