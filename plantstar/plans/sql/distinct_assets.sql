-- Distinct natural asset ids per source.
SELECT DISTINCT 'SCANIA' AS source_system, CAST(vehicle_id AS VARCHAR) AS natural_id FROM fleet_readouts WHERE vehicle_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'MetroPT3', trim(unit_id) FROM compressor_readings WHERE unit_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'Pump', CAST(pump_id AS VARCHAR) FROM pump_readings WHERE pump_id IS NOT NULL
