SELECT movie_id, gender, rating FROM labelled WHERE movie_id IS NOT NULL
