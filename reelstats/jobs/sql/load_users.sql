SELECT user_id, gender, age, age_band, u.occupation_id,
    coalesce(occupation, 'Unknown') AS occupation, zip_code
FROM accepted_users u
JOIN age_bands ON age BETWEEN from_age AND to_age
LEFT JOIN accepted_occupations o ON o.occupation_id = u.occupation_id AND o.is_current
WHERE u.is_current
