-- Catalogue resources typed as raster, vector or table.
SELECT id, dataset_id,
    CASE WHEN kind = 'raster' THEN 'raster'
         WHEN kind = 'tabular' AND extent IS NOT NULL THEN 'vector'
         WHEN kind = 'tabular' THEN 'table' END AS resource_type,
    title, description, uri, extent
FROM catalog_resources
