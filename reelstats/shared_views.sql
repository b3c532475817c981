-- The views that the SQL definitions of the queries build on (DuckDB).
WITH
current_movies AS (
    SELECT * FROM movies WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
),
current_occupations AS (
    SELECT * FROM occupations WHERE occupation_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY occupation_id ORDER BY line_no DESC) = 1
),
age_bands (age_band, from_age, to_age) AS (
    VALUES ('Under 18', -2147483648, 17), ('18-24', 18, 24), ('25-34', 25, 34),
           ('35-44', 35, 44), ('45-54', 45, 54), ('55+', 55, 2147483647)
),
current_users AS (
    SELECT users.*, age_band
    FROM users LEFT JOIN age_bands ON age BETWEEN from_age AND to_age
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
),
-- One row per movie and piece of its genre list, and the same without repeats.
listed_genres AS (
    SELECT movie_id, title, unnest(string_split(coalesce(genres, ''), '|')) AS genre
    FROM current_movies
),
distinct_genres AS (SELECT DISTINCT * FROM listed_genres),
dated_ratings AS (
    SELECT *, CAST(year(rating_day) AS INTEGER) AS rating_year
    FROM (
        SELECT *, CASE WHEN ts BETWEEN -62135596800 AND 253402300799
            THEN DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) END AS rating_day
        FROM ratings
    )
),
counted AS (SELECT * FROM dated_ratings WHERE isfinite(rating)),
labelled AS (
    SELECT counted.*, coalesce(gender, 'Unknown') AS gender,
        coalesce(age_band, 'Unknown') AS age_band, coalesce(occupation, 'Unknown') AS occupation
    FROM counted
    LEFT JOIN current_users USING (user_id)
    LEFT JOIN current_occupations USING (occupation_id)
),
segmented AS (
    SELECT movie_id, rating, unnest(['gender', 'age_band', 'occupation']) AS dimension,
        unnest([gender, age_band, occupation]) AS segment
    FROM labelled WHERE movie_id IS NOT NULL
),
movie_figures AS (
    SELECT movie_id, sum(rating) AS rating_sum, sum(rating) / count(*) AS avg_rating,
        count(*) AS rating_count
    FROM counted WHERE movie_id IS NOT NULL GROUP BY movie_id
),
-- One row per user and movie they rated.
links AS (
    SELECT user_id, movie_id, avg(rating) AS vote, max(rating) >= 4 AS liked
    FROM counted WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id, movie_id
),
-- Every delivered line with its fields as text, and as integers where they parse.
split_lines AS (
    SELECT *, CAST(len(fields) AS INTEGER) AS field_count,
        [CASE WHEN regexp_full_match(field, '[ \t]*[+-]?[0-9]+[ \t]*')
            THEN TRY_CAST(field AS BIGINT) END FOR field IN fields] AS integers
    FROM (
        SELECT *, string_split(line, ',') AS fields
        FROM (
            SELECT 'rating_lines' AS source, line_no, shard, line FROM rating_lines
            UNION ALL SELECT 'movie_lines', line_no, NULL, line FROM movie_lines
            UNION ALL SELECT 'user_lines', line_no, NULL, line FROM user_lines
            UNION ALL SELECT 'occupation_lines', line_no, NULL, line FROM occupation_lines
        )
    )
),
parsed_ratings AS (
    SELECT line_no, shard, field_count, integers[1] AS user_id, integers[2] AS movie_id,
        CASE WHEN isfinite(TRY_CAST(fields[3] AS DOUBLE)) AND regexp_full_match(
            fields[3], '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*'
        ) THEN TRY_CAST(fields[3] AS DOUBLE) END AS rating,
        integers[4] AS ts
    FROM split_lines WHERE source = 'rating_lines'
),
parsed_movies AS (
    SELECT line_no, field_count, integers[1] AS movie_id, fields[2] AS title, fields[3] AS genres
    FROM split_lines WHERE source = 'movie_lines'
),
parsed_users AS (
    SELECT line_no, field_count, integers[1] AS user_id, fields[2] AS gender,
        TRY_CAST(integers[3] AS INTEGER) AS age, integers[4] AS occupation_id, fields[5] AS zip_code
    FROM split_lines WHERE source = 'user_lines'
),
parsed_occupations AS (
    SELECT line_no, field_count, integers[1] AS occupation_id, fields[2] AS occupation
    FROM split_lines WHERE source = 'occupation_lines'
),
accepted_ratings AS (
    SELECT * EXCLUDE (field_count) FROM parsed_ratings
    WHERE field_count = 4 AND COLUMNS(*) IS NOT NULL
),
accepted_movies AS (
    SELECT * EXCLUDE (field_count),
        line_no = max(line_no) OVER (PARTITION BY movie_id) AS is_current
    FROM parsed_movies WHERE field_count = 3 AND COLUMNS(*) IS NOT NULL
),
accepted_users AS (
    SELECT * EXCLUDE (field_count),
        line_no = max(line_no) OVER (PARTITION BY user_id) AS is_current
    FROM parsed_users WHERE field_count = 5 AND COLUMNS(*) IS NOT NULL
),
accepted_occupations AS (
    SELECT * EXCLUDE (field_count),
        line_no = max(line_no) OVER (PARTITION BY occupation_id) AS is_current
    FROM parsed_occupations WHERE field_count = 2 AND COLUMNS(*) IS NOT NULL
)
