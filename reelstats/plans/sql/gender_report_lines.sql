SELECT line_no, printf(
    'MovieID: %d, Title: %s, F: %s, M: %s', movie_id, coalesce(title, ''),
    coalesce(printf('%.2f(%d)', avg(f_rating), count(f_rating)), 'N/A'),
    coalesce(printf('%.2f(%d)', avg(m_rating), count(m_rating)), 'N/A')
) AS line
FROM movies JOIN (
    SELECT movie_id, if(gender = 'F', rating, NULL) AS f_rating,
        if(gender = 'M', rating, NULL) AS m_rating
    FROM labelled
) USING (movie_id)
GROUP BY line_no, movie_id, title
