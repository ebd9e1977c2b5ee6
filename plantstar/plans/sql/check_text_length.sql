-- Text values longer than their declared width.
WITH v AS (
  SELECT 'asset_registry' AS table_name, 'ai4i_machine_id' AS column_name, ai4i_machine_id AS value, 20 AS width FROM asset_registry
  UNION ALL SELECT 'asset_registry', 'scania_vehicle_id', scania_vehicle_id, 50 FROM asset_registry
  UNION ALL SELECT 'asset_registry', 'metropt3_compressor_id', metropt3_compressor_id, 20 FROM asset_registry
  UNION ALL SELECT 'asset_registry', 'pump_id', pump_id, 20 FROM asset_registry
  UNION ALL SELECT 'asset_registry', 'equipment_type', equipment_type, 50 FROM asset_registry
  UNION ALL SELECT 'asset_registry', 'manufacturer', manufacturer, 100 FROM asset_registry
  UNION ALL SELECT 'asset_registry', 'source_system', source_system, 20 FROM asset_registry
  UNION ALL SELECT 'mill_readings', 'product_type', product_type, 1 FROM mill_readings
  UNION ALL SELECT 'unit_incidents', 'failure_kind', failure_kind, 20 FROM unit_incidents
)
SELECT DISTINCT table_name, column_name, value, CAST(length(value) AS INTEGER) AS length, width
FROM v WHERE value IS NOT NULL AND length(value) > width
