SELECT genre, count(*) AS movie_count, count(*) FILTER (rating_count IS NULL) AS unrated_movies,
    count(*) FILTER (rating_count < 5) AS thin_movies,
    count(*) FILTER (rating_count >= 5) AS qualified_movies
FROM distinct_genres LEFT JOIN movie_figures USING (movie_id)
GROUP BY genre
