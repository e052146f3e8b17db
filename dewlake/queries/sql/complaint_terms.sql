WITH judged AS (
    SELECT category_id, f.rating <= 2 AS bad, review_text
    FROM fact_product_review f
    JOIN dim_review ON id = review_id
    WHERE f.rating IN (1, 2, 4, 5)
), sizes AS (
    SELECT category_id, count(*) FILTER (bad) AS lows, count(*) FILTER (NOT bad) AS highs FROM judged GROUP BY ALL
), counts AS (
    SELECT category_id, term, count(*) FILTER (bad) AS low_count, count(*) FILTER (NOT bad) AS high_count
    FROM (SELECT *, unnest(list_distinct(regexp_split_to_array(lower(review_text), '\PL+'))) AS term FROM judged)
    WHERE term <> ''
    GROUP BY ALL
)
SELECT category_id,
    row_number() OVER (PARTITION BY category_id ORDER BY low_count * highs - high_count * lows DESC, term)::INTEGER
        AS place,
    term, low_count, high_count, low_count / lows - high_count / highs AS gap
FROM counts
JOIN sizes USING (category_id)
WHERE lows > 0 AND highs > 0 AND low_count * highs > high_count * lows
QUALIFY place <= 10
