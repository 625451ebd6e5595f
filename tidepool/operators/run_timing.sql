-- Fish ranked by their date of arrival at each site in each year.
WITH kept AS (
  SELECT tag, site, CAST(detected_at AS DATE) AS seen_on FROM detections WHERE tag IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tag, detected_at ORDER BY fetched_at, site, reader, antenna NULLS FIRST) = 1
), numbers AS (
  SELECT TRY_CAST('0x' || split_part(tag, '.', 1) AS HUGEINT) AS maker, TRY_CAST('0x' || split_part(tag, '.', 2) AS HUGEINT) AS serial, site, seen_on
  FROM kept WHERE regexp_matches(tag, '\A[0-9A-Fa-f]+\.[0-9A-Fa-f]+\z')
), arrivals AS (
  SELECT site, year(seen_on)::INT AS year, maker, serial, min(seen_on) AS day
  FROM numbers WHERE maker <> 989 OR serial <> 41394 GROUP BY site, year(seen_on), maker, serial
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site, year ORDER BY day) AS place, count(*) OVER (PARTITION BY site, year) AS n FROM arrivals
)
SELECT site, year, max(n) AS n_fish, min(day) FILTER (10 * place >= n) AS day_10, min(day) FILTER (2 * place >= n) AS day_50,
       min(day) FILTER (10 * place >= 9 * n) AS day_90
FROM ranked GROUP BY site, year
