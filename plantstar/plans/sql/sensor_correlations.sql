-- Pearson's coefficient of every pair of sensors of a source, over distinct rows in which both have a finite value.
WITH sensors AS (
  SELECT table_name, column_name AS name, column_index AS place, MAP {'mill_readings': 'AI4I', 'fleet_readouts': 'SCANIA',
         'compressor_readings': 'MetroPT3', 'pump_readings': 'Pump'}[table_name] AS source
  FROM duckdb_columns() WHERE (table_name = 'fleet_readouts' AND column_name LIKE 'sensor%')
    OR (table_name = 'mill_readings' AND column_index BETWEEN 4 AND 8)
    OR (table_name = 'compressor_readings' AND column_index >= 4)
    OR (table_name = 'pump_readings' AND column_index BETWEEN 2 AND 7)
), long AS (
  SELECT 'AI4I' AS source, * FROM (SELECT row_number() OVER () AS id, CAST(COLUMNS(* EXCLUDE (udi)) AS VARCHAR)
    FROM (SELECT DISTINCT * FROM mill_readings)) UNPIVOT (v FOR name IN (COLUMNS(* EXCLUDE (id))))
  UNION ALL SELECT 'SCANIA', * FROM (SELECT row_number() OVER () AS id, CAST(COLUMNS('sensor_.*') AS VARCHAR)
    FROM (SELECT DISTINCT * FROM fleet_readouts)) UNPIVOT (v FOR name IN (COLUMNS(* EXCLUDE (id))))
  UNION ALL SELECT 'MetroPT3', * FROM (SELECT row_number() OVER () AS id, CAST(COLUMNS(* EXCLUDE (row_no)) AS VARCHAR)
    FROM (SELECT DISTINCT * FROM compressor_readings)) UNPIVOT (v FOR name IN (COLUMNS(* EXCLUDE (id))))
  UNION ALL SELECT 'Pump', * FROM (SELECT row_number() OVER () AS id, CAST(COLUMNS(* EXCLUDE (pump_id)) AS VARCHAR)
    FROM (SELECT DISTINCT * FROM pump_readings)) UNPIVOT (v FOR name IN (COLUMNS(* EXCLUDE (id))))
), parsed AS (
  SELECT source, name, place, id, CAST(trim(v) AS DOUBLE) AS v FROM long JOIN sensors USING (source, name)
  WHERE regexp_full_match(trim(v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?')
    AND (name <> 'sensor_459_8' OR NOT contains(v, 'e'))
), moved AS (SELECT *, v - median(v) OVER (PARTITION BY source, name) AS x FROM parsed
), pairs AS (
  SELECT a.source, a.name AS sensor_a, b.name AS sensor_b, count(*) AS pairs,
         CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.x, b.x) END AS correlation
  FROM moved a JOIN moved b ON a.source = b.source AND a.id = b.id AND a.place < b.place GROUP BY ALL
)
SELECT a.source AS source_system, a.name AS sensor_a, b.name AS sensor_b, coalesce(pairs, 0) AS pairs, correlation
FROM sensors a JOIN sensors b ON a.source = b.source AND a.place < b.place
LEFT JOIN pairs p ON p.source = a.source AND p.sensor_a = a.name AND p.sensor_b = b.name
