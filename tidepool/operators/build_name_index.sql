-- Name-index postings: term counts per taxon with document lengths and frequencies.
WITH names AS (
    SELECT taxon_id, canonical_name AS text FROM taxa WHERE canonical_name IS NOT NULL
    UNION ALL
    SELECT taxon_id, vernacular_name FROM vernacular_names
    WHERE vernacular_name IS NOT NULL AND taxon_id IN (SELECT taxon_id FROM taxa)),
terms AS (
    SELECT taxon_id, unnest(regexp_extract_all(strip_accents(lower(text)), '[\p{L}\p{N}]+')) AS term
    FROM names),
kept AS (
    SELECT * FROM terms WHERE term NOT IN ('a', 'an', 'and', 'at', 'of', 'the', 'in', 'on', 'to')),
tf AS (SELECT taxon_id, term, count(*)::INTEGER AS tf FROM kept GROUP BY taxon_id, term),
dl AS (SELECT taxon_id, sum(tf)::INTEGER AS doc_len FROM tf GROUP BY taxon_id),
df AS (SELECT term, count(*)::BIGINT AS df FROM tf GROUP BY term)
SELECT tf.taxon_id, tf.term, tf.tf, dl.doc_len, df.df
FROM tf JOIN dl USING (taxon_id) JOIN df USING (term)
