-- Non-empty subject strings joined by a space per dataset; null for unparsable metadata.
SELECT id AS dataset_id,
    CASE WHEN metadata IS NULL OR NOT json_valid(metadata) THEN NULL
         ELSE coalesce(array_to_string(list_filter(
                list_transform(json_extract(metadata, '$.subjects[*]'),
                               lambda s: CASE WHEN json_type(s, '$.subject') = 'VARCHAR'
                                              THEN json_extract_string(s, '$.subject') END),
                lambda w: w IS NOT NULL AND w <> ''), ' '), '') END AS search_text
FROM catalog_datasets
