-- The machine fact: cycles with hourly synthetic time in file order, the machine's key and boolean flags.
WITH reg_ids AS (
  SELECT equipment_key, source_system,
         CASE source_system WHEN 'AI4I' THEN ai4i_machine_id WHEN 'SCANIA' THEN scania_vehicle_id
              WHEN 'MetroPT3' THEN metropt3_compressor_id WHEN 'Pump' THEN pump_id END AS natural_id
  FROM asset_registry
), seen AS (
  SELECT 1 AS src_rank, 'AI4I' AS source_system, 'M001' AS natural_id, 0 AS first_position FROM mill_readings
  HAVING count(*) > 0
), fresh AS (
  SELECT s.* FROM seen s
  WHERE NOT EXISTS (SELECT 1 FROM reg_ids r WHERE r.source_system = s.source_system AND r.natural_id = s.natural_id)
), keys AS (
  SELECT source_system, natural_id, min(equipment_key) AS equipment_key FROM (
    SELECT source_system, natural_id, equipment_key FROM reg_ids WHERE natural_id IS NOT NULL
    UNION ALL
    SELECT source_system, natural_id,
           CAST((SELECT max(equipment_key) FROM asset_registry)
                + row_number() OVER (ORDER BY src_rank, first_position, natural_id) AS INTEGER)
    FROM fresh
  ) GROUP BY source_system, natural_id
),
p AS (SELECT row_number() OVER () - 1 AS position, * FROM mill_readings),
t AS (SELECT *, TIMESTAMP '2024-01-01 00:00:00' + to_hours(position) AS event_ts FROM p)
SELECT position + 1 AS ai4i_measurement_id, (SELECT equipment_key FROM keys WHERE source_system = 'AI4I' AND natural_id = 'M001') AS equipment_key,
       CAST(strftime(event_ts, '%Y%m%d%H') AS INTEGER) AS time_key, event_ts, udi, air_temperature_k,
       process_temperature_k, CAST(rotational_speed_rpm AS DOUBLE) AS rotational_speed_rpm, torque_nm,
       CAST(tool_wear_min AS DOUBLE) AS tool_wear_min, product_type, twf <> 0 AS twf_failure, hdf <> 0 AS hdf_failure,
       pwf <> 0 AS pwf_failure, osf <> 0 AS osf_failure, rnf <> 0 AS rnf_failure, machine_failure <> 0 AS machine_failure
FROM t
