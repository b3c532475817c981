SELECT user_id, movie_id, rating, ts, shard, occupation FROM labelled
