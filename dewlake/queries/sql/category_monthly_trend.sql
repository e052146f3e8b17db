WITH monthly AS (
    SELECT category_id, date_trunc('month', review_date)::DATE AS month_start, count(*) AS n, sum(rating) AS stars
    FROM review_mart
    WHERE review_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.category_id, m.month_start, m.n AS review_count, m.stars / m.n AS avg_rating,
    m.n - coalesce(max(e.n) FILTER (date_diff('month', e.month_start, m.month_start) = 1), 0) AS count_change,
    sum(e.stars) / sum(e.n) AS avg_rating_3m
FROM monthly m
JOIN monthly e ON e.category_id = m.category_id AND date_diff('month', e.month_start, m.month_start) BETWEEN 0 AND 2
GROUP BY m.category_id, m.month_start, m.n, m.stars
