-- One row per element of each current record's identifier list.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY identifier
            ORDER BY modified_at DESC NULLS LAST, reference DESC NULLS LAST, main_title DESC NULLS LAST) AS rn
        FROM publications WHERE identifier IS NOT NULL)
    WHERE rn = 1)
SELECT parent_id, list_idx, e.type AS type, e.source_name AS source_name, e.value AS value
FROM (
    SELECT identifier AS parent_id,
           unnest(additional_identifiers) AS e,
           unnest(range(len(additional_identifiers)::BIGINT)) AS list_idx
    FROM current)
WHERE e IS NOT NULL
