-- Counts, NULLs, NaNs, range, mean and stddev of each compressor and pump double column.
WITH u AS (
  SELECT 'compressor_readings' AS table_name, c.name AS column_name, c.v
  FROM compressor_readings, LATERAL (VALUES ('tp2', tp2), ('tp3', tp3), ('h1', h1), ('dv_pressure', dv_pressure),
    ('reservoirs', reservoirs), ('oil_temperature', oil_temperature), ('motor_current', motor_current), ('comp', comp),
    ('dv_eletric', dv_eletric), ('towers', towers), ('mpg', mpg), ('lps', lps), ('pressure_switch', pressure_switch),
    ('oil_level', oil_level), ('caudal_impulses', caudal_impulses)) AS c(name, v)
  UNION ALL
  SELECT 'pump_readings', c.name, c.v
  FROM pump_readings, LATERAL (VALUES ('temperature', temperature), ('vibration', vibration), ('pressure', pressure),
    ('flow_rate', flow_rate), ('rpm', rpm), ('operational_hours', operational_hours)) AS c(name, v)
), k AS (
  SELECT *, CASE WHEN isnan(v) THEN NULL ELSE v END AS x FROM u
)
SELECT table_name, column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(v)) AS nans, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS stddev
FROM k GROUP BY table_name, column_name
