-- Resources with their dataset's title, English abstract, first licence and keywords.
WITH descs AS (
    SELECT dataset_id, pos,
        json_extract_string(d, '$.descriptionType') AS description_type,
        json_extract_string(d, '$.lang') AS lang,
        json_extract_string(d, '$.description') AS description
    FROM (SELECT id AS dataset_id, unnest(json_extract(metadata, '$.descriptions[*]')) AS d,
                 unnest(range(json_array_length(metadata, '$.descriptions')::BIGINT)) AS pos
          FROM catalog_datasets
          WHERE json_valid(metadata) AND json_type(metadata, '$.descriptions') = 'ARRAY')
    WHERE json_type(d) = 'OBJECT'),
abstracts AS (
    SELECT dataset_id, lang,
        string_agg(description, chr(10) ORDER BY pos)
            FILTER (WHERE description_type = 'Abstract' AND description IS NOT NULL) AS abstract,
        string_agg('# ' || description_type || chr(10) || description, chr(10) ORDER BY pos)
            FILTER (WHERE description_type IS NOT NULL AND description IS NOT NULL) AS all_descriptions
    FROM descs GROUP BY dataset_id, lang),
rights AS (
    SELECT dataset_id, pos, json_extract_string(e, '$.lang') AS lang,
           json_extract_string(e, '$.rights') AS rights, json_extract_string(e, '$.rightsURI') AS rights_uri
    FROM (SELECT id AS dataset_id, unnest(json_extract(metadata, '$.rightsList[*]')) AS e,
                 unnest(range(json_array_length(metadata, '$.rightsList')::BIGINT)) AS pos
          FROM catalog_datasets
          WHERE json_valid(metadata) AND json_type(metadata, '$.rightsList') = 'ARRAY')
    WHERE json_type(e) = 'OBJECT'),
first_licence AS (
    SELECT dataset_id, lang, rights, rights_uri FROM (
        SELECT *, row_number() OVER (PARTITION BY dataset_id, lang ORDER BY pos) AS rn FROM rights)
    WHERE rn = 1),
licence AS (
    SELECT dataset_id, rights, rights_uri FROM (
        SELECT *, row_number() OVER (PARTITION BY dataset_id
            ORDER BY (lang = 'en') DESC NULLS LAST, lang NULLS LAST) AS rn FROM first_licence)
    WHERE rn = 1),
subjects AS (
    SELECT dataset_id, pos,
        json_extract_string(e, '$.subject') AS subject,
        json_extract_string(e, '$.subjectScheme') AS scheme,
        json_extract_string(e, '$.schemeURI') AS scheme_uri
    FROM (SELECT id AS dataset_id, unnest(json_extract(metadata, '$.subjects[*]')) AS e,
                 unnest(range(json_array_length(metadata, '$.subjects')::BIGINT)) AS pos
          FROM catalog_datasets
          WHERE json_valid(metadata) AND json_type(metadata, '$.subjects') = 'ARRAY')
    WHERE json_type(e) = 'OBJECT'),
kw_first AS (
    SELECT dataset_id, subject, min(pos) AS p FROM subjects WHERE subject IS NOT NULL GROUP BY ALL),
keywords AS (
    SELECT dataset_id, list(subject ORDER BY p) AS keywords FROM kw_first GROUP BY dataset_id)
SELECT r.id AS resource_id, r.dataset_id, d.title || ' - ' || r.title AS title,
    a.abstract, l.rights, l.rights_uri, coalesce(k.keywords, []) AS keywords
FROM catalog_resources r
JOIN catalog_datasets d ON r.dataset_id = d.id
LEFT JOIN abstracts a ON a.dataset_id = d.id AND a.lang = 'en'
LEFT JOIN licence l ON l.dataset_id = d.id
LEFT JOIN keywords k ON k.dataset_id = d.id
