-- Primary or natural keys that occur more than once.
SELECT 'asset_registry' AS table_name, 'equipment_key' AS key_columns, CAST(equipment_key AS VARCHAR) AS key_value,
       count(*) AS occurrences FROM asset_registry WHERE equipment_key IS NOT NULL GROUP BY equipment_key HAVING count(*) > 1
UNION ALL SELECT 'asset_registry', 'source_system,ai4i_machine_id', source_system || '|' || ai4i_machine_id, count(*)
  FROM asset_registry WHERE source_system IS NOT NULL AND ai4i_machine_id IS NOT NULL
  GROUP BY source_system, ai4i_machine_id HAVING count(*) > 1
UNION ALL SELECT 'asset_registry', 'source_system,scania_vehicle_id', source_system || '|' || scania_vehicle_id, count(*)
  FROM asset_registry WHERE source_system IS NOT NULL AND scania_vehicle_id IS NOT NULL
  GROUP BY source_system, scania_vehicle_id HAVING count(*) > 1
UNION ALL SELECT 'asset_registry', 'source_system,metropt3_compressor_id', source_system || '|' || metropt3_compressor_id, count(*)
  FROM asset_registry WHERE source_system IS NOT NULL AND metropt3_compressor_id IS NOT NULL
  GROUP BY source_system, metropt3_compressor_id HAVING count(*) > 1
UNION ALL SELECT 'asset_registry', 'source_system,pump_id', source_system || '|' || pump_id, count(*)
  FROM asset_registry WHERE source_system IS NOT NULL AND pump_id IS NOT NULL
  GROUP BY source_system, pump_id HAVING count(*) > 1
UNION ALL SELECT 'fleet_specs', 'vehicle_id', CAST(vehicle_id AS VARCHAR), count(*) FROM fleet_specs
  WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING count(*) > 1
UNION ALL SELECT 'fleet_labels', 'vehicle_id', CAST(vehicle_id AS VARCHAR), count(*) FROM fleet_labels
  WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING count(*) > 1
UNION ALL SELECT 'fleet_tte', 'vehicle_id', CAST(vehicle_id AS VARCHAR), count(*) FROM fleet_tte
  WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING count(*) > 1
UNION ALL SELECT 'mill_readings', 'udi', CAST(udi AS VARCHAR), count(*) FROM mill_readings
  WHERE udi IS NOT NULL GROUP BY udi HAVING count(*) > 1
UNION ALL SELECT 'unit_incidents', 'incident_id', CAST(incident_id AS VARCHAR), count(*) FROM unit_incidents
  WHERE incident_id IS NOT NULL GROUP BY incident_id HAVING count(*) > 1
