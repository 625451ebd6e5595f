-- Resources per dataset, ascending by count.
SELECT dataset_id, count(*) AS n FROM catalog_resources GROUP BY dataset_id ORDER BY n
