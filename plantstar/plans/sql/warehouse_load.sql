-- Rows of every dimension and fact after a whole load, and equipment rows per source.
WITH seen AS (
  SELECT 'AI4I' AS source, 'M001' AS id FROM mill_readings
  UNION SELECT 'SCANIA', CAST(vehicle_id AS VARCHAR) FROM fleet_readouts
  UNION SELECT 'MetroPT3', trim(unit_id) FROM compressor_readings
  UNION SELECT 'Pump', CAST(pump_id AS VARCHAR) FROM pump_readings
), known AS (
  SELECT source_system, CASE source_system WHEN 'AI4I' THEN ai4i_machine_id WHEN 'SCANIA' THEN scania_vehicle_id
                        WHEN 'MetroPT3' THEN metropt3_compressor_id WHEN 'Pump' THEN pump_id END FROM asset_registry
), equipment AS (
  SELECT source_system AS source FROM asset_registry
  UNION ALL SELECT source FROM (SELECT * FROM seen WHERE id IS NOT NULL EXCEPT SELECT * FROM known)
), compressor AS (
  SELECT CASE WHEN regexp_full_match(reading_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(reading_ts, '%Y-%m-%d %H:%M:%S') END AS ts FROM compressor_readings
), hours AS (
  SELECT greatest(TIMESTAMP '2026-12-31 23:00:00',
                  TIMESTAMP '2024-01-01 00:00:00' + to_hours((SELECT count(*) FROM mill_readings) - 1),
                  date_trunc('hour', TIMESTAMP '2024-01-01 00:00:00' + to_minutes((SELECT count(*) FROM pump_readings) - 1))) AS last
)
SELECT 'rows' AS kind, 'dim_equipment' AS item, count(*) AS value FROM equipment
UNION ALL SELECT 'rows', 'dim_time', date_diff('hour', TIMESTAMP '2020-01-01 00:00:00', last) + 1 FROM hours
UNION ALL SELECT 'rows', 'dim_failure_type', 7
UNION ALL SELECT 'rows', 'fact_ai4i', count(*) FROM mill_readings
UNION ALL SELECT 'rows', 'fact_scania', count(*) FROM fleet_readouts
UNION ALL SELECT 'rows', 'fact_metropt3', count(*) FROM compressor
WHERE ts >= TIMESTAMP '2020-01-01 00:00:00' AND ts < TIMESTAMP '2027-01-01 00:00:00'
UNION ALL SELECT 'rows', 'fact_pump', count(*) FROM pump_readings
UNION ALL SELECT 'assets', source, count(*) FROM equipment GROUP BY source
