-- The enriched publication report: current records with derived fields, dated up to 2026-01-01,
-- of type academic article or monograph (any case), without repeats, newest first.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY identifier
            ORDER BY modified_at DESC NULLS LAST, reference DESC NULLS LAST, main_title DESC NULLS LAST) AS rn
        FROM publications WHERE identifier IS NOT NULL)
    WHERE rn = 1),
refs AS (
SELECT identifier,
    json_extract_string(r, '$.publicationInstance.type') AS pub_instance_type,
    json_extract_string(r, '$.publicationInstance.volume') AS pub_instance_volume,
    json_extract_string(r, '$.publicationContext.identifier') AS context_identifier,
    json_extract_string(r, '$.publicationContext.year') AS context_year,
    json_extract_string(r, '$.publicationContext.name') AS context_name,
    json_extract_string(r, '$.publicationContext.type') AS context_type,
    json_extract_string(r, '$.publicationContext.series.printIssn') AS print_issn,
    json_extract_string(r, '$.publicationContext.series.onlineIssn') AS online_issn,
    json_extract_string(r, '$.doi') AS doi,
    json_extract_string(r, '$.publicationContext.seriesNumber') AS series_number,
    json_extract_string(r, '$.publicationContext.series.name') AS series_name
FROM (SELECT identifier, CASE WHEN json_valid(reference) THEN reference END AS r FROM current)),

parts AS (
    SELECT identifier,
        json_extract_string(d, '$.year') AS y,
        json_extract_string(d, '$.month') AS m,
        json_extract_string(d, '$.day') AS dd
    FROM (SELECT identifier, CASE WHEN json_valid(publication_date) THEN publication_date END AS d FROM current)),
ints AS (
    SELECT identifier, y,
        CASE WHEN regexp_full_match(y, '[+-]?[0-9]+') THEN try_cast(y AS INTEGER) END AS yi,
        CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN try_cast(m AS INTEGER) END AS mi,
        CASE WHEN regexp_full_match(dd, '[+-]?[0-9]+') THEN try_cast(dd AS INTEGER) END AS di
    FROM parts),
dates AS (
SELECT identifier, y AS pub_year, mi AS pub_month, di AS pub_day,
    CASE WHEN yi IS NULL THEN NULL
         WHEN mi IS NOT NULL AND di IS NOT NULL THEN try_cast(printf('%04d-%02d-%02d', yi, mi, di) AS DATE)
         ELSE try_cast(printf('%04d-01-01', yi) AS DATE) END AS pub_date
FROM ints),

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
    FROM particles),
lists AS (
    SELECT identifier,
        list(citation_name ORDER BY sequence NULLS LAST, list_pos) AS cits,
        list(name ORDER BY sequence NULLS LAST, list_pos) AS names
    FROM cited WHERE citation_name IS NOT NULL GROUP BY identifier),
authors AS (
SELECT c.identifier,
    CASE WHEN coalesce(len(cits), 0) = 0 THEN NULL
         WHEN len(cits) = 1 THEN cits[1]
         ELSE array_to_string(cits[1:len(cits) - 1], ', ') || ' & ' || cits[len(cits)] END AS citation_authors,
    CASE WHEN coalesce(len(names), 0) = 0 THEN NULL ELSE array_to_string(names, ', ') END AS authors,
    coalesce(len(cits), 0)::INTEGER AS n_authors
FROM current c LEFT JOIN lists l ON c.identifier = l.identifier),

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
    FROM rows GROUP BY parent_id),
source_ids AS (
SELECT c.identifier, f.* EXCLUDE (parent_id)
FROM current c LEFT JOIN firsts f ON c.identifier = f.parent_id),
report AS (
    SELECT c.identifier, c.main_title, c.status, c.modified_at,
        r.pub_instance_type, r.pub_instance_volume, r.context_identifier, r.context_year, r.context_name,
        r.context_type, r.print_issn, r.online_issn, r.doi, r.series_number, r.series_name,
        d.pub_year, d.pub_month, d.pub_day, d.pub_date, a.citation_authors, a.authors,
        s.id_registry_main, s.id_archive_main, s.id_registry_inst, s.id_archive_inst, s.id_registry_none,
        s.id_registry_uni_a, s.id_registry_uni_b, s.id_registry_uni_c
    FROM current c
    JOIN refs r ON r.identifier = c.identifier
    JOIN dates d ON d.identifier = c.identifier
    JOIN authors a ON a.identifier = c.identifier
    JOIN source_ids s ON s.identifier = c.identifier)
SELECT DISTINCT * FROM report
WHERE pub_date <= DATE '2026-01-01'
  AND lower(pub_instance_type) IN ('academicarticle', 'academicmonograph')
ORDER BY pub_date DESC NULLS LAST, main_title ASC NULLS LAST
