SELECT movie_id,
    avg(rating) FILTER (gender = 'F') AS f_avg, count(*) FILTER (gender = 'F') AS f_count,
    avg(rating) FILTER (gender = 'M') AS m_avg, count(*) FILTER (gender = 'M') AS m_count
FROM labelled
WHERE movie_id IS NOT NULL
GROUP BY movie_id
