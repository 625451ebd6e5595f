-- Distinct subject keywords of each dataset in order of first appearance.
WITH s AS (
    SELECT dataset_id, pos, json_extract_string(e, '$.subject') AS subject
    FROM (SELECT id AS dataset_id, unnest(json_extract(metadata, '$.subjects[*]')) AS e,
                 unnest(range(json_array_length(metadata, '$.subjects')::BIGINT)) AS pos
          FROM catalog_datasets
          WHERE json_valid(metadata) AND json_type(metadata, '$.subjects') = 'ARRAY')),
firsts AS (
    SELECT dataset_id, subject, min(pos) AS first_pos FROM s WHERE subject IS NOT NULL
    GROUP BY dataset_id, subject)
SELECT d.dataset_id, coalesce(list(f.subject ORDER BY f.first_pos) FILTER (WHERE f.subject IS NOT NULL), []) AS keywords
FROM (SELECT DISTINCT dataset_id FROM s) d LEFT JOIN firsts f ON d.dataset_id = f.dataset_id
GROUP BY d.dataset_id
