-- First identifier value per source label for each current record.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY identifier
            ORDER BY modified_at DESC NULLS LAST, reference DESC NULLS LAST, main_title DESC NULLS LAST) AS rn
        FROM publications WHERE identifier IS NOT NULL)
    WHERE rn = 1),
rows AS (
    SELECT identifier AS parent_id, e.source_name AS source_name, e.value AS value, list_idx
    FROM (SELECT identifier, unnest(additional_identifiers) AS e,
                 unnest(range(len(additional_identifiers)::BIGINT)) AS list_idx FROM current)
    WHERE e IS NOT NULL),
firsts AS (
    SELECT parent_id,
        first(value ORDER BY list_idx) FILTER (WHERE source_name = 'registry@main') AS id_registry_main,
        first(value ORDER BY list_idx) FILTER (WHERE source_name = 'archive@main') AS id_archive_main,
        first(value ORDER BY list_idx) FILTER (WHERE source_name = 'registry@inst') AS id_registry_inst,
        first(value ORDER BY list_idx) FILTER (WHERE source_name = 'archive@inst') AS id_archive_inst,
        first(value ORDER BY list_idx) FILTER (WHERE source_name = 'registry@none') AS id_registry_none,
        first(value ORDER BY list_idx) FILTER (WHERE source_name = 'registry@uni_a') AS id_registry_uni_a,
        first(value ORDER BY list_idx) FILTER (WHERE source_name = 'registry@uni_b') AS id_registry_uni_b,
        first(value ORDER BY list_idx) FILTER (WHERE source_name = 'registry@uni_c') AS id_registry_uni_c
    FROM rows GROUP BY parent_id)
SELECT c.identifier, f.* EXCLUDE (parent_id)
FROM current c LEFT JOIN firsts f ON c.identifier = f.parent_id
