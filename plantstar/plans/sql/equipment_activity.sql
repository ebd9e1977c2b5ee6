-- Readings, first and last hour and failures of every registered asset.
WITH i AS (
  SELECT incident_id, upper(trim(unit_id)) AS unit,
         CASE WHEN end_ts IS NULL THEN start_ts ELSE least(start_ts, end_ts) END AS s,
         CASE WHEN end_ts IS NULL THEN TIMESTAMP '9999-12-31 23:59:59' ELSE greatest(start_ts, end_ts) END AS e
  FROM (SELECT * FROM unit_incidents UNION ALL SELECT * FROM depot_incidents)
), r AS (
  SELECT 'AI4I' AS source, 'M001' AS id, CAST(strftime(TIMESTAMP '2024-01-01 00:00:00' + to_hours(row_number() OVER () - 1), '%Y%m%d%H') AS INTEGER) AS hour,
         machine_failure <> 0 AS failing FROM mill_readings
  UNION ALL
  SELECT 'Pump', CAST(pump_id AS VARCHAR), CAST(strftime(TIMESTAMP '2024-01-01 00:00:00' + to_minutes(row_number() OVER () - 1), '%Y%m%d%H') AS INTEGER),
         maintenance_flag <> 0 FROM pump_readings
  UNION ALL
  SELECT 'SCANIA', CAST(vehicle_id AS VARCHAR), NULL, failed FROM fleet_readouts LEFT JOIN (
    SELECT vehicle_id, split, CASE WHEN bool_and(f) = bool_or(f) THEN bool_and(f) END AS failed FROM (
      SELECT vehicle_id, 'train' AS split, in_study_repair <> 0 AS f FROM fleet_tte
      UNION ALL SELECT vehicle_id, split, class_label <> 0 FROM fleet_labels WHERE split <> 'train') GROUP BY ALL)
    USING (vehicle_id, split)
  UNION ALL
  SELECT 'MetroPT3', unit, CAST(strftime(ts, '%Y%m%d%H') AS INTEGER),
         EXISTS (SELECT 1 FROM i WHERE i.unit = upper(c.unit) AND ts BETWEEN s AND e)
  FROM (SELECT trim(unit_id) AS unit, ts FROM (
    SELECT unit_id, CASE WHEN regexp_full_match(reading_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                         THEN try_strptime(reading_ts, '%Y-%m-%d %H:%M:%S') END AS ts FROM compressor_readings)
  WHERE ts >= TIMESTAMP '2020-01-01 00:00:00' AND ts < TIMESTAMP '2027-01-01 00:00:00') c
), a AS (
  SELECT source, id, count(*) AS readings, min(hour) AS first_hour, max(hour) AS last_hour,
         count(*) FILTER (failing) AS failing, avg(CAST(failing AS INTEGER)) AS rate FROM r GROUP BY source, id
), seen AS (
  SELECT DISTINCT source, id FROM r UNION SELECT 'MetroPT3', trim(unit_id) FROM compressor_readings
), known AS (
  SELECT source_system AS source, coalesce(CASE source_system WHEN 'AI4I' THEN ai4i_machine_id WHEN 'SCANIA' THEN scania_vehicle_id
    WHEN 'MetroPT3' THEN metropt3_compressor_id WHEN 'Pump' THEN pump_id END,
    ai4i_machine_id, scania_vehicle_id, metropt3_compressor_id, pump_id) AS id, equipment_key FROM asset_registry
), equipment AS (
  SELECT source, id, row_number() OVER (PARTITION BY source, id ORDER BY equipment_key) AS k FROM known
  UNION ALL SELECT source, id, 1 FROM seen ANTI JOIN known USING (source, id)
)
SELECT q.source AS source_system, q.id AS natural_id, coalesce(readings, 0) AS readings, first_hour AS first_time_key,
       last_hour AS last_time_key, coalesce(failing, 0) AS failing_readings, rate AS failure_rate
FROM equipment q LEFT JOIN a ON q.source = a.source AND q.id = a.id AND q.k = 1
