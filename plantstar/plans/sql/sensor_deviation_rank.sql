-- Sensors ranked per source by mean deviation from the normal mean during malfunction.
WITH u AS (
  SELECT 'Pump' AS source_system, maintenance_flag AS label, c.sensor, c.x
  FROM pump_readings, LATERAL (VALUES ('temperature', temperature), ('vibration', vibration), ('pressure', pressure),
    ('flow_rate', flow_rate), ('rpm', rpm), ('operational_hours', operational_hours)) AS c(sensor, x)
  UNION ALL
  SELECT 'AI4I', machine_failure, c.sensor, c.x
  FROM mill_readings, LATERAL (VALUES ('air_temperature_k', air_temperature_k),
    ('process_temperature_k', process_temperature_k), ('rotational_speed_rpm', CAST(rotational_speed_rpm AS DOUBLE)),
    ('torque_nm', torque_nm), ('tool_wear_min', CAST(tool_wear_min AS DOUBLE))) AS c(sensor, x)
), names AS (SELECT DISTINCT source_system, sensor FROM u),
k AS (SELECT * FROM u WHERE label IN (0, 1) AND x IS NOT NULL),
n AS (SELECT source_system, sensor, avg(x) AS normal_mean, stddev_samp(x) AS normal_stddev FROM k WHERE label = 0 GROUP BY 1, 2),
f AS (
  SELECT k.source_system, k.sensor, count(*) AS failing_rows, avg(abs(x - n.normal_mean)) AS dev
  FROM k LEFT JOIN n USING (source_system, sensor) WHERE label = 1 GROUP BY 1, 2
), s AS (
  SELECT names.source_system, names.sensor, n.normal_mean, n.normal_stddev, coalesce(f.failing_rows, 0) AS failing_rows,
         CASE WHEN n.normal_stddev <> 0 AND coalesce(f.failing_rows, 0) > 0 THEN f.dev / n.normal_stddev END AS score
  FROM names LEFT JOIN n USING (source_system, sensor) LEFT JOIN f USING (source_system, sensor)
)
SELECT *, CAST(rank() OVER (PARTITION BY source_system ORDER BY score DESC NULLS LAST) AS INTEGER) AS rank FROM s
