SELECT user_id, movie_id, rating, ts, shard, gender FROM labelled
