SELECT user_id, movie_id, rating, ts, count(*) AS copy_count, count(DISTINCT shard) AS shard_count
FROM counted
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
