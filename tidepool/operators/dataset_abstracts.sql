-- Abstracts and '# type' description blocks per dataset and language.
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
    FROM descs GROUP BY dataset_id, lang)
SELECT dataset_id, lang, abstract, all_descriptions FROM abstracts
