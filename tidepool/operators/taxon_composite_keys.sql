-- Composite key of each vernacular name row.
SELECT taxon_id, language, vernacular_name,
       concat_ws('|', CAST(taxon_id AS VARCHAR), language, vernacular_name) AS composite_key
FROM vernacular_names
