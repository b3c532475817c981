SELECT * FROM accepted_ratings ANTI JOIN ratings USING (user_id, movie_id, rating, ts)
