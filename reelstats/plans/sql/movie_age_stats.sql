SELECT line_no, movie_id, title,
    avg(rating) FILTER (age_band = 'Under 18') AS age_under_18_avg,
    count(*) FILTER (age_band = 'Under 18') AS age_under_18_count,
    avg(rating) FILTER (age_band = '18-24') AS age_18_24_avg,
    count(*) FILTER (age_band = '18-24') AS age_18_24_count,
    avg(rating) FILTER (age_band = '25-34') AS age_25_34_avg,
    count(*) FILTER (age_band = '25-34') AS age_25_34_count,
    avg(rating) FILTER (age_band = '35-44') AS age_35_44_avg,
    count(*) FILTER (age_band = '35-44') AS age_35_44_count,
    avg(rating) FILTER (age_band = '45-54') AS age_45_54_avg,
    count(*) FILTER (age_band = '45-54') AS age_45_54_count,
    avg(rating) FILTER (age_band = '55+') AS age_55_plus_avg,
    count(*) FILTER (age_band = '55+') AS age_55_plus_count
FROM movies JOIN labelled USING (movie_id)
GROUP BY ALL
