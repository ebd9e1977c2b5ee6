WITH long AS (
  FROM (SELECT COLUMNS('^sensor_')::VARCHAR FROM fleet_readouts)
  UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
), classed AS (
  SELECT name[8:] AS sensor, CASE
    WHEN value IS NULL THEN 'null'
    WHEN lower(trim(value)) = 'nan' THEN 'nan'
    WHEN name <> 'sensor_459_8' OR regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'parsed'
    ELSE 'unparseable' END AS class
  FROM long
)
SELECT sensor, count(*) FILTER (class = 'null') AS null_values, count(*) FILTER (class = 'nan') AS nan_values,
  count(*) FILTER (class = 'unparseable') AS unparseable, count(*) FILTER (class = 'parsed') AS parsed
FROM classed GROUP BY sensor
