-- Environment readings after an incremental load by read_at cursor, batch by batch.
WITH batches AS (
    SELECT fetched_at, max(read_at) AS batch_max FROM environment_readings GROUP BY fetched_at),
cursors AS (
    SELECT fetched_at,
        max(batch_max) OVER (ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor
    FROM batches),
fresh AS (
    SELECT e.* FROM environment_readings e JOIN cursors c USING (fetched_at)
    WHERE c.cursor IS NULL OR e.read_at > c.cursor)
SELECT site, read_at, water_temperature, water_level, conductivity, fetched_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY fetched_at, read_at
        ORDER BY site NULLS FIRST, water_temperature NULLS FIRST, water_level NULLS FIRST,
                 conductivity NULLS FIRST) AS rn
    FROM fresh)
WHERE rn = 1
