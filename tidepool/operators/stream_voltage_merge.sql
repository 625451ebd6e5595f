-- Final table of the streaming voltage merge: the latest fetch per (site, read_at).
SELECT site, reader, read_at, voltage, temperature, fetched_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY site, read_at
        ORDER BY fetched_at DESC, voltage DESC NULLS LAST, temperature DESC NULLS LAST,
                 reader DESC NULLS LAST) AS rn
    FROM reader_voltage)
WHERE rn = 1
