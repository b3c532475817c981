SELECT movie_id, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS genre_no,
    unnest(pieces) AS genre, CAST(len(pieces) AS INTEGER) AS genre_count
FROM (SELECT movie_id, string_split(coalesce(genres, ''), '|') AS pieces FROM current_movies)
