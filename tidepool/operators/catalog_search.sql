-- Resources whose title, or their dataset's title, contains the text 'salmon'.
SELECT r.id AS resource_id, r.dataset_id, r.title
FROM catalog_resources r LEFT JOIN catalog_datasets d ON r.dataset_id = d.id
WHERE coalesce(contains(r.title, 'salmon'), false) OR coalesce(contains(d.title, 'salmon'), false)
