SELECT user_id, movie_id, rating, ts, shard,
    to_json(string_split(coalesce(genres, ''), '|'))::TEXT AS genre_list
FROM counted JOIN current_movies USING (movie_id)
