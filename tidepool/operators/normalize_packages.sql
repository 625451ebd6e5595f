-- Normalised portal packages.
WITH p AS (
    SELECT *,
        list_filter(extras, lambda x, i: len(list_filter(extras[i + 1:], lambda y: y.key = x.key)) = 0
                    AND x.key IS NOT NULL) AS extras_last
    FROM packages)
SELECT id, name, title,
    organization.name AS organization_name, organization.title AS organization_title,
    CASE WHEN associated_parties IS NULL OR associated_parties = '' THEN [] ELSE list_transform(string_split(associated_parties, ','), lambda s: trim(s)) END AS associated_parties,
    CASE WHEN datasets IS NULL OR datasets = '' THEN [] ELSE list_transform(string_split(datasets, ','), lambda s: trim(s)) END AS datasets,
    CASE WHEN funding IS NULL OR funding = '' THEN [] ELSE list_transform(string_split(funding, ','), lambda s: trim(s)) END AS funding,
    CASE WHEN location IS NULL OR location = '' THEN [] ELSE list_transform(string_split(location, ','), lambda s: trim(s)) END AS location,
    CASE WHEN persons IS NULL OR persons = '' THEN [] ELSE list_transform(string_split(persons, ','), lambda s: trim(s)) END AS persons,
    CASE WHEN protocol IS NULL OR protocol = '' THEN [] ELSE list_transform(string_split(protocol, ','), lambda s: trim(s)) END AS protocol,
    CASE WHEN scientific_name IS NULL OR scientific_name = '' THEN [] ELSE list_transform(string_split(scientific_name, ','), lambda s: trim(s)) END AS scientific_name,
    CASE WHEN embargo IS NULL OR embargo = '' THEN NULL ELSE try_strptime(embargo, '%Y-%m-%d')::DATE END AS embargo,
    CASE WHEN temporal_start IS NULL OR temporal_start = '' THEN NULL ELSE try_strptime(temporal_start, '%Y-%m-%d')::DATE END AS temporal_start,
    CASE WHEN temporal_end IS NULL OR temporal_end = '' THEN NULL ELSE try_strptime(temporal_end, '%Y-%m-%d')::DATE END AS temporal_end,
    map_from_entries(extras_last) AS extras,
    (list_filter(extras_last, lambda e: e.key = 'base_name'))[1].value AS extras_base_name,
    list_transform(tags, lambda t: t.name) AS tags,
    '[' || array_to_string(list_filter(
        list_transform(CASE WHEN json_valid(resources) THEN json_extract(resources, '$[*]') END,
                       lambda r: json_extract_string(r, '$.id')),
        lambda x: x IS NOT NULL AND x <> ''), ', ') || ']' AS resources_ids,
    'https://data.example.org/dataset/' || coalesce(name, '') AS url
FROM p
