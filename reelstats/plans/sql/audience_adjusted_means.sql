WITH cells AS (
    SELECT movie_id, avg(rating) AS mean,
        sum(count(*)) OVER (PARTITION BY gender, age_band) / sum(count(*)) OVER () AS share
    FROM labelled WHERE movie_id IS NOT NULL GROUP BY movie_id, gender, age_band
)
SELECT movie_id, avg_rating, rating_count, sum(share * mean) / sum(share) AS adjusted_rating,
    sum(share) AS audience_share
FROM cells JOIN movie_figures USING (movie_id)
GROUP BY ALL
