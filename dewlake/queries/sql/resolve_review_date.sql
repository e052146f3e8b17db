WITH texts AS (
    SELECT id, review_date AS date_text, created_at::DATE AS loaded,
        try_cast(regexp_extract(review_date, '([0-9]+) days ago', 1) AS INTEGER) AS days_back
    FROM bronze_review
)
SELECT id, date_text, CASE
    WHEN contains(date_text, 'a day ago') THEN loaded - 1
    WHEN regexp_matches(date_text, '[0-9] days ago') THEN CASE WHEN days_back <= 99999 THEN loaded - days_back END
    WHEN regexp_matches(date_text, '[0-9] hours ago') THEN loaded
    WHEN regexp_full_match(date_text, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}') THEN try_strptime(date_text, '%d %b %Y')::DATE
    END AS review_date
FROM texts
