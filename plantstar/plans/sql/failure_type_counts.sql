-- Unified readings and failing readings per source and failure type.
WITH compressor AS (
  SELECT * FROM compressor_readings
  WHERE try_strptime(reading_ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(reading_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND CAST(strftime(try_strptime(reading_ts, '%Y-%m-%d %H:%M:%S'), '%Y%m%d%H') AS INTEGER)
        BETWEEN 2020010100 AND 2026123123
), unified AS (
  SELECT 'AI4I' AS source_system,
         CASE WHEN coalesce(twf <> 0, false) THEN 'TWF' WHEN coalesce(hdf <> 0, false) THEN 'HDF'
              WHEN coalesce(pwf <> 0, false) THEN 'PWF' WHEN coalesce(osf <> 0, false) THEN 'OSF'
              WHEN coalesce(rnf <> 0, false) THEN 'RNF' END AS failure_type,
         CAST(machine_failure <> 0 AS INTEGER) AS label_binary
  FROM mill_readings
  UNION ALL
  SELECT 'MetroPT3', NULL, 0 FROM compressor
  UNION ALL
  SELECT 'Pump', CASE WHEN maintenance_flag <> 0 THEN 'Pump_Failure' END, CAST(maintenance_flag <> 0 AS INTEGER)
  FROM pump_readings
)
SELECT source_system, failure_type, count(*) AS rows, count(*) FILTER (WHERE label_binary = 1) AS failing_rows
FROM unified GROUP BY source_system, failure_type
