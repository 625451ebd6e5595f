-- Detections once per (tag, detected_at) with year, month and day of detection (UTC).
SELECT *, year(detected_at)::INTEGER AS year, month(detected_at)::INTEGER AS month,
       day(detected_at)::INTEGER AS day
FROM (
SELECT tag, detected_at, site, reader, antenna, fetched_at, CASE WHEN regexp_full_match(tag, '[0-9A-Fa-f]+\.[0-9A-Fa-f]+') THEN
        CAST(CAST(('0x' || split_part(tag, '.', 1)) AS UBIGINT) AS VARCHAR) || '.' ||
        lpad(CAST(CAST(('0x' || split_part(tag, '.', 2)) AS UBIGINT) AS VARCHAR),
             greatest(12, length(CAST(CAST(('0x' || split_part(tag, '.', 2)) AS UBIGINT) AS VARCHAR)))::INTEGER, '0')
    END AS tag_decimal
FROM (
    SELECT *, row_number() OVER (PARTITION BY tag, detected_at
        ORDER BY fetched_at, site NULLS FIRST, reader NULLS FIRST, antenna NULLS FIRST) AS rn
    FROM detections WHERE tag IS NOT NULL)
WHERE rn = 1
)
