-- Whether each telemetry table can be read and how many rows it has.
SELECT 'detections' AS table_name, true AS table_exists, (SELECT count(*) FROM detections) AS n_rows,
       (SELECT count(*) FROM detections) > 0 AS has_rows
UNION ALL
SELECT 'reader_voltage', true, (SELECT count(*) FROM reader_voltage), (SELECT count(*) FROM reader_voltage) > 0
UNION ALL
SELECT 'environment_readings', true, (SELECT count(*) FROM environment_readings),
       (SELECT count(*) FROM environment_readings) > 0
UNION ALL
SELECT 'missing_table', false, NULL, false
