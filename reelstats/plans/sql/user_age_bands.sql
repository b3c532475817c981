SELECT user_id, age, age_band FROM current_users
