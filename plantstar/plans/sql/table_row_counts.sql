-- Row count of every raw table and of the registry.
SELECT 'fleet_readouts' AS table_name, count(*) AS row_count FROM fleet_readouts
UNION ALL SELECT 'fleet_specs', count(*) FROM fleet_specs
UNION ALL SELECT 'fleet_labels', count(*) FROM fleet_labels
UNION ALL SELECT 'fleet_tte', count(*) FROM fleet_tte
UNION ALL SELECT 'compressor_readings', count(*) FROM compressor_readings
UNION ALL SELECT 'unit_incidents', count(*) FROM unit_incidents
UNION ALL SELECT 'pump_readings', count(*) FROM pump_readings
UNION ALL SELECT 'mill_readings', count(*) FROM mill_readings
UNION ALL SELECT 'asset_registry', count(*) FROM asset_registry
