-- Failure rate per source and work shift of the unified readings.
WITH compressor AS (
  SELECT CASE WHEN regexp_full_match(reading_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(reading_ts, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM compressor_readings
), unified AS (
  SELECT 'AI4I' AS source_system, hour(TIMESTAMP '2024-01-01 00:00:00' + to_hours(row_number() OVER () - 1)) AS h,
         CAST(machine_failure <> 0 AS INTEGER) AS label_binary
  FROM mill_readings
  UNION ALL
  SELECT 'MetroPT3', hour(ts), 0 FROM compressor
  WHERE ts IS NOT NULL AND CAST(strftime(ts, '%Y%m%d%H') AS INTEGER) BETWEEN 2020010100 AND 2026123123
  UNION ALL
  SELECT 'Pump', hour(TIMESTAMP '2024-01-01 00:00:00' + to_minutes(row_number() OVER () - 1)),
         CAST(maintenance_flag <> 0 AS INTEGER)
  FROM pump_readings
)
SELECT source_system,
       CASE WHEN h BETWEEN 6 AND 13 THEN 'Morning' WHEN h BETWEEN 14 AND 21 THEN 'Afternoon' ELSE 'Night' END AS shift,
       count(*) AS rows, count(*) FILTER (WHERE label_binary = 1) AS failing_rows, avg(label_binary) AS failure_rate
FROM unified GROUP BY 1, 2
