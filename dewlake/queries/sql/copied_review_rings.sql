WITH RECURSIVE postings AS (
    SELECT DISTINCT reviewer_name, review_text
    FROM bronze_review
    WHERE reviewer_name <> '' AND length(review_text) >= 100
), links AS (
    SELECT DISTINCT a.reviewer_name AS here, b.reviewer_name AS there
    FROM postings a
    JOIN postings b ON a.review_text = b.review_text AND a.reviewer_name <> b.reviewer_name
), reach AS (
    SELECT here, there FROM links
    UNION SELECT r.here, l.there FROM reach r JOIN links l ON l.here = r.there
)
SELECT here AS reviewer_name, min(there) AS ring_name, count(*) AS ring_size FROM reach GROUP BY here
