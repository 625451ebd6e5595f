-- Citation name 'Surname, I.' of every contributor of each current record.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY identifier
            ORDER BY modified_at DESC NULLS LAST, reference DESC NULLS LAST, main_title DESC NULLS LAST) AS rn
        FROM publications WHERE identifier IS NOT NULL)
    WHERE rn = 1),
contributors_rows AS (
    SELECT identifier, list_pos::INTEGER AS list_pos,
        try_cast(json_extract_string(e, '$.sequence') AS INTEGER) AS sequence,
        json_extract_string(e, '$.identity.name') AS name
    FROM (
        SELECT identifier,
            unnest(json_extract(c, '$[*]')) AS e,
            unnest(range(json_array_length(c)::BIGINT)) AS list_pos
        FROM (SELECT identifier, contributors AS c FROM current
              WHERE json_valid(contributors) AND json_type(contributors) = 'ARRAY'))),
tokens AS (
    SELECT *, list_filter(regexp_split_to_array(name, '\s+'), lambda t: t <> '') AS toks
    FROM contributors_rows),
particles AS (
    SELECT *, coalesce(list_position(list_transform(toks, lambda t: lower(t) IN
        ('van', 'von', 'der', 'den', 'de', 'del', 'da', 'di', 'la', 'le', 'du', 'ter', 'ten')), true), 0) AS p
    FROM tokens),
cited AS (
    SELECT identifier, list_pos, sequence, name,
        CASE WHEN toks IS NULL OR len(toks) = 0 THEN NULL ELSE
            (CASE WHEN p > 0 THEN array_to_string(toks[p:], ' ') ELSE toks[len(toks)] END)
            || ', ' ||
            array_to_string(list_transform(
                CASE WHEN p = 1 THEN toks[1:1]
                     WHEN p > 1 AND p - 1 >= 3 THEN toks[1:2]
                     WHEN p > 1 THEN toks[1:1]
                     WHEN len(toks) >= 3 THEN toks[1:2]
                     ELSE toks[1:1] END,
                lambda t: left(t, 1) || '.'), '')
        END AS citation_name
    FROM particles)
SELECT identifier, list_pos, sequence, name, citation_name FROM cited
