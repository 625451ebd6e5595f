-- Visits of each fish to each river site, read straight from the detections in order.
WITH decimals AS (
  SELECT detected_at, site, reader, antenna, fetched_at, tag,
         regexp_matches(tag, '\A[0-9A-Fa-f]+\.[0-9A-Fa-f]+\z') AS readable
  FROM detections WHERE tag IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tag, detected_at ORDER BY fetched_at, site, reader, antenna NULLS FIRST) = 1
), seen AS (
  SELECT maker || '.' || lpad(serial, greatest(length(serial), 12)::INT, '0') AS fish, site, detected_at
  FROM (SELECT ('0x' || split_part(tag, '.', 1))::HUGEINT::VARCHAR AS maker, ('0x' || split_part(tag, '.', 2))::HUGEINT::VARCHAR AS serial,
               site, detected_at FROM decimals WHERE readable)
), flagged AS (
  SELECT *, lag(site) OVER w AS before,
         coalesce(lag(site) OVER w <> site OR detected_at - lag(detected_at) OVER w > INTERVAL 24 HOURS, TRUE) AS begins
  FROM seen WHERE fish <> '989.000000041394'
  WINDOW w AS (PARTITION BY fish ORDER BY detected_at, site)
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY fish ORDER BY detected_at, site ROWS UNBOUNDED PRECEDING) AS visit FROM flagged
), visits AS (
  SELECT fish, site, min(detected_at) AS arrived_at, max(detected_at) AS left_at, count(*) AS n_detections,
         max(before) FILTER (begins) AS previous_site
  FROM numbered GROUP BY fish, visit, site
)
SELECT v.*, (SELECT arg_max(e.water_temperature, {'r': e.read_at, 'f': e.fetched_at, 't': e.water_temperature})
             FROM environment_readings e
             WHERE e.site = v.site AND e.water_temperature IS NOT NULL AND e.read_at <= v.arrived_at
               AND e.read_at >= v.arrived_at - INTERVAL 24 HOURS) AS water_temperature
FROM visits v
