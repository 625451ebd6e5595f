-- First rights text and URI per dataset and language.
WITH r AS (
    SELECT dataset_id, pos, json_extract_string(e, '$.lang') AS lang,
           json_extract_string(e, '$.rights') AS rights, json_extract_string(e, '$.rightsURI') AS rights_uri
    FROM (SELECT id AS dataset_id, unnest(json_extract(metadata, '$.rightsList[*]')) AS e,
                 unnest(range(json_array_length(metadata, '$.rightsList')::BIGINT)) AS pos
          FROM catalog_datasets
          WHERE json_valid(metadata) AND json_type(metadata, '$.rightsList') = 'ARRAY')
    WHERE json_type(e) = 'OBJECT')
SELECT dataset_id, lang, rights, rights_uri FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, lang ORDER BY pos) AS rn FROM r)
WHERE rn = 1
