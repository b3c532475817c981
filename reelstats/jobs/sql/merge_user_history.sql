WITH versions AS (
    SELECT user_id, gender, age, occupation_id, zip_code, min(arrival) AS arrival
    FROM (
        SELECT user_id, coalesce(gender, '') AS gender, age, occupation_id,
            coalesce(zip_code, '') AS zip_code, 1 AS arrival
        FROM current_users
        UNION ALL
        SELECT user_id, gender, age, occupation_id, zip_code, 2 FROM accepted_users WHERE is_current
    )
    GROUP BY ALL
)
SELECT user_id,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY arrival) AS INTEGER) AS version_no,
    gender, age, occupation_id, zip_code,
    arrival = max(arrival) OVER (PARTITION BY user_id) AS is_current
FROM versions
