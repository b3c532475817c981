SELECT user_id, movie_id, rating, ts, rating_year, title, genres, gender, age_band, occupation
FROM labelled LEFT JOIN current_movies USING (movie_id)
