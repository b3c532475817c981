SELECT user_id, line_no, gender, age, occupation_id, zip_code FROM current_users
