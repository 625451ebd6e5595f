-- Current records matching any valid pair: type AcademicArticle (any case) or print ISSN 1504-3312.
SELECT identifier, pub_instance_type, print_issn FROM (
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY identifier
            ORDER BY modified_at DESC NULLS LAST, reference DESC NULLS LAST, main_title DESC NULLS LAST) AS rn
        FROM publications WHERE identifier IS NOT NULL)
    WHERE rn = 1)
SELECT identifier,
    json_extract_string(r, '$.publicationInstance.type') AS pub_instance_type,
    json_extract_string(r, '$.publicationInstance.volume') AS pub_instance_volume,
    json_extract_string(r, '$.publicationContext.identifier') AS context_identifier,
    json_extract_string(r, '$.publicationContext.year') AS context_year,
    json_extract_string(r, '$.publicationContext.name') AS context_name,
    json_extract_string(r, '$.publicationContext.type') AS context_type,
    json_extract_string(r, '$.publicationContext.series.printIssn') AS print_issn,
    json_extract_string(r, '$.publicationContext.series.onlineIssn') AS online_issn,
    json_extract_string(r, '$.doi') AS doi,
    json_extract_string(r, '$.publicationContext.seriesNumber') AS series_number,
    json_extract_string(r, '$.publicationContext.series.name') AS series_name
FROM (SELECT identifier, CASE WHEN json_valid(reference) THEN reference END AS r FROM current)
)
WHERE coalesce(lower(pub_instance_type) = 'academicarticle', false)
   OR coalesce(print_issn = '1504-3312', false)
