WITH RECURSIVE keyed AS (
    SELECT id, nullif(rtrim(regexp_extract(lower(product_url), '^[^?#]*'), '/'), '') AS url,
        nullif(trim(lower(brand_name), ' '), '') AS brand, nullif(trim(lower(product_name), ' '), '') AS title
    FROM bronze_product
), links AS (
    SELECT a.id AS here, b.id AS there FROM keyed a JOIN keyed b USING (url)
    UNION SELECT a.id, b.id FROM keyed a JOIN keyed b USING (brand, title)
), reach AS (
    SELECT id AS here, id AS there FROM keyed
    UNION SELECT r.here, l.there FROM reach r JOIN links l ON l.here = r.there
)
SELECT here AS product_id, min(there) AS group_id, count(*) AS group_size FROM reach GROUP BY here
