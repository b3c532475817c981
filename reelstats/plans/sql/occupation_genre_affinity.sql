SELECT occupation, genre, avg(rating) AS avg_rating, count(*) AS rating_count,
    count(*) * sum(count(*)) OVER () / (
        sum(count(*)) OVER (PARTITION BY occupation) * sum(count(*)) OVER (PARTITION BY genre)
    ) AS lift
FROM labelled JOIN listed_genres USING (movie_id)
GROUP BY occupation, genre
