-- One row per element of each dataset's descriptions list.
SELECT dataset_id, pos::INTEGER AS pos,
    json_extract_string(d, '$.descriptionType') AS description_type,
    json_extract_string(d, '$.lang') AS lang,
    json_extract_string(d, '$.description') AS description
FROM (
    SELECT id AS dataset_id, unnest(json_extract(metadata, '$.descriptions[*]')) AS d,
           unnest(range(json_array_length(metadata, '$.descriptions')::BIGINT)) AS pos
    FROM catalog_datasets
    WHERE json_valid(metadata) AND json_type(metadata, '$.descriptions') = 'ARRAY')
