SELECT occupation, avg(rating) AS avg_rating, count(*) AS rating_count,
    CAST(row_number() OVER (ORDER BY avg(rating) DESC, occupation) AS INTEGER) AS rank_no
FROM labelled
GROUP BY occupation
