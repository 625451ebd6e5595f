-- (person_id, identifier) for each current publication listing the person.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY identifier
            ORDER BY modified_at DESC NULLS LAST, reference DESC NULLS LAST, main_title DESC NULLS LAST) AS rn
        FROM publications WHERE identifier IS NOT NULL)
    WHERE rn = 1),
ids AS (
    SELECT identifier, try_cast(json_extract_string(e, '$.identity.id') AS BIGINT) AS person_id
    FROM (SELECT identifier, unnest(json_extract(contributors, '$[*]')) AS e FROM current
          WHERE json_valid(contributors) AND json_type(contributors) = 'ARRAY'))
SELECT DISTINCT i.person_id, i.identifier
FROM ids i JOIN (SELECT DISTINCT person_id FROM employees WHERE person_id IS NOT NULL) p
  ON i.person_id = p.person_id
