-- Faceted search: type AcademicArticle, context Journal or Report, status not DRAFT,
-- published from 2020-01-01 up to (not including) 2025-01-01.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY identifier
            ORDER BY modified_at DESC NULLS LAST, reference DESC NULLS LAST, main_title DESC NULLS LAST) AS rn
        FROM publications WHERE identifier IS NOT NULL)
    WHERE rn = 1),
f AS (
    SELECT identifier, status,
        CASE WHEN json_valid(reference) THEN json_extract_string(reference, '$.publicationInstance.type') END AS pub_instance_type,
        CASE WHEN json_valid(reference) THEN json_extract_string(reference, '$.publicationContext.type') END AS context_type,
        CASE WHEN json_valid(publication_date) THEN json_extract_string(publication_date, '$.year') END AS y,
        CASE WHEN json_valid(publication_date) THEN json_extract_string(publication_date, '$.month') END AS m,
        CASE WHEN json_valid(publication_date) THEN json_extract_string(publication_date, '$.day') END AS dd
    FROM current),
g AS (
    SELECT *,
        CASE WHEN regexp_full_match(y, '[+-]?[0-9]+') THEN try_cast(y AS INTEGER) END AS yi,
        CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN try_cast(m AS INTEGER) END AS mi,
        CASE WHEN regexp_full_match(dd, '[+-]?[0-9]+') THEN try_cast(dd AS INTEGER) END AS di
    FROM f),
h AS (
    SELECT *, CASE WHEN yi IS NULL THEN NULL
                   WHEN mi IS NOT NULL AND di IS NOT NULL THEN try_cast(printf('%04d-%02d-%02d', yi, mi, di) AS DATE)
                   ELSE try_cast(printf('%04d-01-01', yi) AS DATE) END AS pub_date
    FROM g)
SELECT identifier, pub_instance_type, context_type, status, pub_date
FROM h
WHERE pub_instance_type = 'AcademicArticle'
  AND context_type IN ('Journal', 'Report')
  AND (status IS NULL OR status <> 'DRAFT')
  AND pub_date >= DATE '2020-01-01' AND pub_date < DATE '2025-01-01'
