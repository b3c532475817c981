SELECT * FROM parsed_movies
