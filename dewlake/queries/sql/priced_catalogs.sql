SELECT * EXCLUDE (price, digits), CASE WHEN regexp_full_match(digits, '[0-9]{1,18}') THEN digits::BIGINT END AS price
FROM (SELECT *, regexp_replace(price, 'Rp\.[ \t\n\v\f\r]?|\.', '', 'g') AS digits FROM daily_catalogs)
