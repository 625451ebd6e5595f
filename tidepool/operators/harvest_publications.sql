-- Current publication records: the latest version of each identifier.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY identifier
            ORDER BY modified_at DESC NULLS LAST, reference DESC NULLS LAST, main_title DESC NULLS LAST) AS rn
        FROM publications WHERE identifier IS NOT NULL)
    WHERE rn = 1)
SELECT identifier, main_title, abstract, publication_date, reference, contributors, status,
       created_at, modified_at
FROM current
