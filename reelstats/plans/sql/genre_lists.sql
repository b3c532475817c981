SELECT movie_id, to_json(string_split(coalesce(genres, ''), '|'))::TEXT AS genre_list
FROM current_movies
