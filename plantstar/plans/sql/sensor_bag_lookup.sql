-- Truck readouts whose sensor 459_8 parses to a number, with that number.
WITH v AS (SELECT vehicle_id, time_step AS time_step_raw, TRY_CAST(trim(sensor_459_8) AS DOUBLE) AS value FROM fleet_readouts)
SELECT vehicle_id, time_step_raw, value FROM v WHERE value IS NOT NULL AND NOT isnan(value)
