-- Truck readouts whose missing sensors hold the truck's latest earlier value, with specifications and outcome.
WITH readouts AS (SELECT DISTINCT ON (vehicle_id, time_step) * FROM fleet_readouts
), long AS (
  SELECT vehicle_id, split, time_step, sensor[8:] AS sensor,
         CASE WHEN sensor <> 'sensor_459_8' OR regexp_full_match(trim(v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN nullif(CAST(trim(v) AS DOUBLE), 'nan') END AS v
  FROM (SELECT vehicle_id, split, time_step, CAST(COLUMNS('sensor_.*') AS VARCHAR) FROM readouts)
  UNPIVOT INCLUDE NULLS (v FOR sensor IN (COLUMNS('sensor_.*')))
), filled AS (
  SELECT *, last_value(v IGNORE NULLS) OVER (PARTITION BY vehicle_id, sensor ORDER BY time_step) AS value FROM long
), rows AS (
  SELECT vehicle_id, split, time_step, map_from_entries(list({'k': sensor, 'v': value})) AS sensors,
         CAST(count(value) - count(v) AS INTEGER) AS filled FROM filled GROUP BY ALL
), outcome AS (
  SELECT vehicle_id, split, CASE WHEN bool_and(f) = bool_or(f) THEN bool_and(f) END AS has_failed FROM (
    SELECT vehicle_id, 'train' AS split, in_study_repair <> 0 AS f FROM fleet_tte
    UNION ALL SELECT vehicle_id, split, class_label <> 0 FROM fleet_labels WHERE split <> 'train') GROUP BY ALL
), specs AS (SELECT vehicle_id, lower(trim(COLUMNS('spec_.*'))) FROM fleet_specs)
SELECT vehicle_id, r.split, time_step, sensors, filled, s.* EXCLUDE (vehicle_id), has_failed,
       CASE WHEN r.split = 'train' AND in_study_repair <> 0 THEN length_of_study_time_step - time_step END AS time_to_repair
FROM rows r LEFT JOIN specs s USING (vehicle_id) LEFT JOIN fleet_tte USING (vehicle_id)
LEFT JOIN outcome o USING (vehicle_id, split)
