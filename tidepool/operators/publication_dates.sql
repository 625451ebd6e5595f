-- Year, month, day and date (1 January when month or day is missing) per current record.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY identifier
            ORDER BY modified_at DESC NULLS LAST, reference DESC NULLS LAST, main_title DESC NULLS LAST) AS rn
        FROM publications WHERE identifier IS NOT NULL)
    WHERE rn = 1),
parts AS (
    SELECT identifier,
        json_extract_string(d, '$.year') AS y,
        json_extract_string(d, '$.month') AS m,
        json_extract_string(d, '$.day') AS dd
    FROM (SELECT identifier, CASE WHEN json_valid(publication_date) THEN publication_date END AS d FROM current)),
ints AS (
    SELECT identifier, y,
        CASE WHEN regexp_full_match(y, '[+-]?[0-9]+') THEN try_cast(y AS INTEGER) END AS yi,
        CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN try_cast(m AS INTEGER) END AS mi,
        CASE WHEN regexp_full_match(dd, '[+-]?[0-9]+') THEN try_cast(dd AS INTEGER) END AS di
    FROM parts)
SELECT identifier, y AS pub_year, mi AS pub_month, di AS pub_day,
    CASE WHEN yi IS NULL THEN NULL
         WHEN mi IS NOT NULL AND di IS NOT NULL THEN try_cast(printf('%04d-%02d-%02d', yi, mi, di) AS DATE)
         ELSE try_cast(printf('%04d-01-01', yi) AS DATE) END AS pub_date
FROM ints
