SELECT user_id, movie_id, rating, ts, shard, 'stored' AS origin FROM ratings
UNION ALL
SELECT user_id, movie_id, rating, ts, shard, 'delivered' FROM accepted_ratings
