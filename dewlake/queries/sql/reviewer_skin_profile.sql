WITH described AS (
    SELECT id, trim(regexp_replace(regexp_replace(
        reviewer_description, '^[[:space:]]*,', ''), '[[:space:]]*,[[:space:]]*$', ''), ' ') AS description
    FROM bronze_review
)
SELECT id, description,
    coalesce([k FOR k IN ['Combination', 'Dry', 'Oily', 'Normal'] IF contains(description, k)][1], 'Unknown')
        AS skin_type,
    coalesce([k FOR k IN ['Dark', 'Light', 'Medium'] IF contains(description, k)][1], 'Unknown') AS skin_tone,
    coalesce([k FOR k IN ['Neutral', 'Warm', 'Cool'] IF contains(description, k)][1], 'Unknown') AS undertone
FROM described
