SELECT user_id, movie_id, rating, ts, shard, rating_year FROM dated_ratings
