SELECT * FROM accepted_ratings
