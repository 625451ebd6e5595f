-- Packages flattened one level: organization fields as columns, lists as JSON text.
SELECT id, name, title, organization.name AS organization__name, organization.title AS organization__title,
       associated_parties, datasets, funding, location, persons, protocol, scientific_name, embargo, temporal_start, temporal_end,
       CAST(to_json(extras) AS VARCHAR) AS extras, CAST(to_json(tags) AS VARCHAR) AS tags, resources, metadata_modified
FROM packages
