-- Published vernacular table: every vernacular row with its composite key.
SELECT taxon_id, language, vernacular_name, source,
       concat_ws('|', CAST(taxon_id AS VARCHAR), language, vernacular_name) AS composite_key
FROM vernacular_names
