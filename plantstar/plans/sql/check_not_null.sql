-- NULLs in required columns of the registry, the machine fact and the pump fact.
-- Every machine and pump reading is registered by its load and every synthetic hour is in the
-- extended calendar, so equipment_key and time_key are never NULL there.
SELECT * FROM (
  SELECT 'asset_registry' AS table_name, 'source_system' AS column_name,
         count(*) FILTER (WHERE source_system IS NULL) AS null_rows FROM asset_registry
  UNION ALL SELECT 'fact_ai4i', 'udi', count(*) FILTER (WHERE udi IS NULL) FROM mill_readings
  UNION ALL SELECT 'fact_ai4i', 'air_temperature_k', count(*) FILTER (WHERE air_temperature_k IS NULL) FROM mill_readings
  UNION ALL SELECT 'fact_ai4i', 'process_temperature_k', count(*) FILTER (WHERE process_temperature_k IS NULL) FROM mill_readings
  UNION ALL SELECT 'fact_ai4i', 'rotational_speed_rpm', count(*) FILTER (WHERE rotational_speed_rpm IS NULL) FROM mill_readings
  UNION ALL SELECT 'fact_ai4i', 'torque_nm', count(*) FILTER (WHERE torque_nm IS NULL) FROM mill_readings
  UNION ALL SELECT 'fact_ai4i', 'tool_wear_min', count(*) FILTER (WHERE tool_wear_min IS NULL) FROM mill_readings
  UNION ALL SELECT 'fact_pump', 'is_failing', count(*) FILTER (WHERE maintenance_flag IS NULL) FROM pump_readings
) WHERE null_rows > 0
