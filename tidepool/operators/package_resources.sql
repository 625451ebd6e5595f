-- One row per package resource; missing native fields filled from case-variant extras.
WITH r AS (
    SELECT id AS package_id, name AS package_name, list_pos::INTEGER AS list_pos,
        json_extract_string(e, '$.id') AS resource_id, json_extract_string(e, '$.name') AS name,
        json_extract_string(e, '$.url') AS url, json_extract_string(e, '$.format') AS format,
        json_extract_string(e, '$.size') AS size, json_extract_string(e, '$.Size') AS size_x,
        json_extract_string(e, '$.created') AS created, json_extract_string(e, '$.Created') AS created_x,
        json_extract_string(e, '$.mimetype') AS mimetype, json_extract_string(e, '$."Media type"') AS mimetype_x
    FROM (SELECT id, name, unnest(json_extract(resources, '$[*]')) AS e,
                 unnest(range(json_array_length(resources)::BIGINT)) AS list_pos
          FROM packages WHERE json_valid(resources) AND json_type(resources) = 'ARRAY')),
f AS (
    SELECT *,
        CASE WHEN (size IS NULL OR size = '' OR size = '0') AND size_x IS NOT NULL AND size_x <> 'None' THEN size_x ELSE size END AS size_v,
        CASE WHEN (created IS NULL OR created = '' OR created = '0') AND created_x IS NOT NULL AND created_x <> 'None' THEN created_x ELSE created END AS created_v,
        CASE WHEN (mimetype IS NULL OR mimetype = '' OR mimetype = '0') AND mimetype_x IS NOT NULL AND mimetype_x <> 'None' THEN mimetype_x ELSE mimetype END AS mimetype_v
    FROM r)
SELECT package_id, package_name, list_pos, resource_id, name, url, format,
    CASE WHEN regexp_full_match(size_v, '[0-9.eE+-]+') AND try_cast(size_v AS DOUBLE) = floor(try_cast(size_v AS DOUBLE))
         THEN printf('%d', try_cast(size_v AS DOUBLE)::BIGINT) ELSE size_v END AS size,
    created_v AS created, mimetype_v AS mimetype
FROM f
