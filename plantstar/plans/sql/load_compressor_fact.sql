-- The compressor fact: readings with a valid time inside the 2020-2026 calendar, with the unit's key.
WITH reg_ids AS (
  SELECT equipment_key, source_system,
         CASE source_system WHEN 'AI4I' THEN ai4i_machine_id WHEN 'SCANIA' THEN scania_vehicle_id
              WHEN 'MetroPT3' THEN metropt3_compressor_id WHEN 'Pump' THEN pump_id END AS natural_id
  FROM asset_registry
), seen AS (
  SELECT 3 AS src_rank, 'MetroPT3' AS source_system, trim(unit_id) AS natural_id, min(pos) AS first_position
  FROM (SELECT row_number() OVER () - 1 AS pos, unit_id FROM compressor_readings) WHERE unit_id IS NOT NULL GROUP BY trim(unit_id)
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
p AS (
  SELECT row_number() OVER () - 1 AS position, *,
         CASE WHEN regexp_full_match(reading_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(reading_ts, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM compressor_readings
)
SELECT position + 1 AS metro_measurement_id, k.equipment_key, trim(p.unit_id) AS unit_id,
       CAST(strftime(ts, '%Y%m%d%H') AS INTEGER) AS time_key, ts AS event_ts, tp2 AS tp2_pressure_bar,
       tp3 AS tp3_pressure_bar, h1 AS h1_pressure_bar, dv_pressure AS dv_pressure_bar,
       reservoirs AS reservoirs_pressure_bar, oil_temperature AS oil_temperature_celsius,
       motor_current AS motor_current_amps,
       CASE WHEN isnan(comp) THEN NULL ELSE comp <> 0 END AS comp_signal,
       CASE WHEN isnan(dv_eletric) THEN NULL ELSE dv_eletric <> 0 END AS dv_electric_signal,
       CASE WHEN isnan(towers) THEN NULL ELSE towers <> 0 END AS towers_signal,
       CASE WHEN isnan(mpg) THEN NULL ELSE mpg <> 0 END AS mpg_signal,
       CASE WHEN isnan(lps) THEN NULL ELSE lps <> 0 END AS lps_signal,
       CASE WHEN isnan(pressure_switch) THEN NULL ELSE pressure_switch <> 0 END AS pressure_switch,
       CASE WHEN isnan(oil_level) THEN NULL ELSE oil_level <> 0 END AS oil_level_ok,
       CASE WHEN isnan(caudal_impulses) THEN NULL ELSE caudal_impulses <> 0 END AS caudal_impulse,
       'unknown' AS label_status
FROM p LEFT JOIN keys k ON k.source_system = 'MetroPT3' AND k.natural_id = trim(p.unit_id)
WHERE ts IS NOT NULL AND CAST(strftime(ts, '%Y%m%d%H') AS INTEGER) BETWEEN 2020010100 AND 2026123123
