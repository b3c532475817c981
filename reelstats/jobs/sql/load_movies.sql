SELECT line_no, movie_id, title, genres,
    CAST(len(string_split(genres, '|')) AS INTEGER) AS genre_count, is_current
FROM accepted_movies
