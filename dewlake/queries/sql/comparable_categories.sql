SELECT id, category_url, CASE WHEN category_name <> '' THEN category_name ELSE array_to_string(list_transform(
    string_split(regexp_replace(regexp_extract(category_url, '/products/[^/]+/([^/?]+)', 1), '-[0-9]+$', ''), ' '),
    lambda word: upper(word[1]) || lower(word[2:])), ' ') END AS category_name
FROM bronze_category
