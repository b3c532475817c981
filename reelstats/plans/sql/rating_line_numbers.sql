SELECT * EXCLUDE (field_count) FROM parsed_ratings
