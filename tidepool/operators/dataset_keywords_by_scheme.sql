-- Map of subject scheme to theme keywords and vocabulary per dataset.
WITH subjects AS (
    SELECT dataset_id, pos,
        json_extract_string(e, '$.subject') AS subject,
        json_extract_string(e, '$.subjectScheme') AS scheme,
        json_extract_string(e, '$.schemeURI') AS scheme_uri
    FROM (SELECT id AS dataset_id, unnest(json_extract(metadata, '$.subjects[*]')) AS e,
                 unnest(range(json_array_length(metadata, '$.subjects')::BIGINT)) AS pos
          FROM catalog_datasets
          WHERE json_valid(metadata) AND json_type(metadata, '$.subjects') = 'ARRAY')
    WHERE json_type(e) = 'OBJECT'),
schemes AS (
    SELECT dataset_id, coalesce(scheme, 'default') AS k,
        coalesce(list(subject ORDER BY pos) FILTER (WHERE subject IS NOT NULL), []) AS keywords,
        first(scheme ORDER BY pos) FILTER (WHERE scheme_uri IS NOT NULL) AS vocab_name,
        first(scheme_uri ORDER BY pos) FILTER (WHERE scheme_uri IS NOT NULL) AS vocab_uri,
        count(*) FILTER (WHERE scheme_uri IS NOT NULL) AS n_uri
    FROM subjects GROUP BY dataset_id, coalesce(scheme, 'default'))
SELECT dataset_id, map_from_entries(list({'key': k, 'value': {
        'keywords_type': 'theme', 'keywords': keywords,
        'vocabulary': CASE WHEN n_uri > 0 THEN {'name': vocab_name, 'uri': vocab_uri} END}})) AS keywords
FROM schemes GROUP BY dataset_id
