SELECT line_no, occupation_id, occupation FROM accepted_occupations
