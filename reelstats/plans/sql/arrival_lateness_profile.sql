SELECT shard, CASE WHEN lateness = 0 THEN 'on_time' WHEN lateness <= 3600 THEN 'hour'
        WHEN lateness <= 86400 THEN 'day' WHEN lateness <= 2592000 THEN 'month'
        ELSE 'longer' END AS lateness_class,
    count(*) AS line_count, max(lateness) AS max_lateness
FROM (
    SELECT shard, max(ts) OVER (PARTITION BY shard ORDER BY line_no) - ts AS lateness
    FROM accepted_ratings WHERE ts BETWEEN -62135596800 AND 253402300799
)
GROUP BY ALL
