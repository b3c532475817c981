WITH closing AS (
    SELECT coalesce((
        SELECT [
            '',
            '--- PHIM CÓ ĐIỂM TRUNG BÌNH CAO NHẤT (>= 5 LƯỢT ĐÁNH GIÁ) ---',
            printf('Title: %s, Avg: %.2f, Count: %d', coalesce(title, ''), avg_rating, rating_count)
        ]
        FROM movies JOIN movie_figures USING (movie_id)
        WHERE rating_count >= 5 ORDER BY avg_rating DESC, movie_id, line_no LIMIT 1
    ), ['Không có phim nào có >= 5 lượt đánh giá.']) AS lines
)
SELECT CAST(generate_subscripts(lines, 1) - 1 AS INTEGER) AS position, unnest(lines) AS line
FROM closing
