SELECT CASE WHEN regexp_full_match(zip_code, ' *[0-9]{5}(-[0-9]{4})? *')
        THEN left(trim(zip_code, ' '), 3) ELSE 'Unknown' END AS zip_area,
    avg(rating) AS avg_rating, count(*) AS rating_count, count(DISTINCT user_id) AS rater_count
FROM counted LEFT JOIN current_users USING (user_id)
GROUP BY ALL
