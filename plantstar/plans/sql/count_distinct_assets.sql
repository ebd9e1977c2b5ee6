-- Distinct non-null asset ids per source.
SELECT 'AI4I' AS source_system, CAST(least(count(*), 1) AS BIGINT) AS asset_count FROM mill_readings
UNION ALL SELECT 'SCANIA', count(DISTINCT vehicle_id) FROM fleet_readouts
UNION ALL SELECT 'MetroPT3', count(DISTINCT trim(unit_id)) FROM compressor_readings
UNION ALL SELECT 'Pump', count(DISTINCT pump_id) FROM pump_readings
