SELECT movie_id, count(*) AS rating_count, quantile_cont(rating, 0.25) AS lower_quartile,
    quantile_cont(rating, 0.5) AS median_rating, quantile_cont(rating, 0.75) AS upper_quartile,
    stddev_samp(rating) AS rating_stddev, count(*) FILTER (rating <= 2) AS low_count,
    count(*) FILTER (rating >= 4) AS high_count
FROM counted
WHERE movie_id IS NOT NULL
GROUP BY movie_id
