-- Decimal form of each detection's tag code.
SELECT tag, detected_at, CASE WHEN regexp_full_match(tag, '[0-9A-Fa-f]+\.[0-9A-Fa-f]+') THEN
        CAST(CAST(('0x' || split_part(tag, '.', 1)) AS UBIGINT) AS VARCHAR) || '.' ||
        lpad(CAST(CAST(('0x' || split_part(tag, '.', 2)) AS UBIGINT) AS VARCHAR),
             greatest(12, length(CAST(CAST(('0x' || split_part(tag, '.', 2)) AS UBIGINT) AS VARCHAR)))::INTEGER, '0')
    END AS tag_decimal
FROM detections
