-- Per compressor unit and calendar hour of the loaded readings.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(reading_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(reading_ts, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM compressor_readings
), k AS (
  SELECT trim(unit_id) AS unit_id, CAST(strftime(ts, '%Y%m%d%H') AS INTEGER) AS time_key, tp2, oil_temperature,
         motor_current, CASE WHEN isnan(comp) THEN NULL ELSE CAST(comp <> 0 AS DOUBLE) END AS comp_on
  FROM p WHERE ts IS NOT NULL
)
SELECT unit_id, time_key, count(*) AS readings, avg(tp2) AS mean_tp2, avg(oil_temperature) AS mean_oil_temperature,
       avg(motor_current) AS mean_motor_current, avg(comp_on) AS comp_on_share
FROM k WHERE time_key BETWEEN 2020010100 AND 2026123123
GROUP BY unit_id, time_key
