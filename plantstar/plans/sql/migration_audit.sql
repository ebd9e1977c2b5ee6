-- Per source audit of the unified table (machine, compressor and pump facts).
WITH mill AS (
  SELECT * FROM mill_readings
), compressor AS (
  SELECT * FROM compressor_readings
  WHERE regexp_full_match(reading_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(reading_ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND CAST(strftime(try_strptime(reading_ts, '%Y-%m-%d %H:%M:%S'), '%Y%m%d%H') AS INTEGER)
        BETWEEN 2020010100 AND 2026123123
), unified AS (
  SELECT 'AI4I' AS source_system, air_temperature_k - 273.15 AS temperature_celsius, CAST(NULL AS DOUBLE) AS pressure_bar,
         CAST(rotational_speed_rpm AS DOUBLE) AS rpm, CAST(machine_failure <> 0 AS INTEGER) AS label_binary
  FROM mill
  UNION ALL
  SELECT 'MetroPT3', oil_temperature, tp2, NULL, 0 FROM compressor
  UNION ALL
  SELECT 'Pump', temperature, pressure, rpm, CAST(maintenance_flag <> 0 AS INTEGER) FROM pump_readings
)
SELECT source_system, count(*) AS row_count, count(temperature_celsius) AS has_temp,
       count(pressure_bar) AS has_pressure, count(rpm) AS has_rpm, avg(label_binary) AS failure_rate
FROM unified GROUP BY source_system
