SELECT gender, age_band, occupation, avg(rating) AS avg_rating, count(*) AS rating_count,
    count(DISTINCT user_id) AS rater_count
FROM labelled
GROUP BY CUBE (gender, age_band, occupation)
HAVING count(*) > 0
