-- Share of readings each digital compressor signal is on, per unit and day.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(reading_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(reading_ts, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM compressor_readings
), k AS (
  SELECT trim(unit_id) AS unit_id, CAST(ts AS DATE) AS day, comp, dv_eletric, towers, mpg, lps, pressure_switch,
         oil_level, caudal_impulses
  FROM p WHERE ts IS NOT NULL AND CAST(strftime(ts, '%Y%m%d%H') AS INTEGER) BETWEEN 2020010100 AND 2026123123
), u AS (
  SELECT unit_id, day, 'comp_signal' AS signal, comp AS v FROM k
  UNION ALL SELECT unit_id, day, 'dv_electric_signal', dv_eletric FROM k
  UNION ALL SELECT unit_id, day, 'towers_signal', towers FROM k
  UNION ALL SELECT unit_id, day, 'mpg_signal', mpg FROM k
  UNION ALL SELECT unit_id, day, 'lps_signal', lps FROM k
  UNION ALL SELECT unit_id, day, 'pressure_switch', pressure_switch FROM k
  UNION ALL SELECT unit_id, day, 'oil_level_ok', oil_level FROM k
  UNION ALL SELECT unit_id, day, 'caudal_impulse', caudal_impulses FROM k
), b AS (
  SELECT unit_id, day, signal, CASE WHEN v IS NULL OR isnan(v) THEN NULL ELSE CAST(v <> 0 AS DOUBLE) END AS on_v FROM u
)
SELECT unit_id, day, signal, count(on_v) AS readings, avg(on_v) AS on_share FROM b GROUP BY unit_id, day, signal
