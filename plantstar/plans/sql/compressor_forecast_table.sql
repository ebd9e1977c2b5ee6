-- Mean signals of the day that ends with an hour, and the hours from its end to the unit's next failure.
WITH readings AS (
  SELECT upper(trim(unit_id)) AS unit_id, date_trunc('hour', ts) AS h, tp2 AS tp2_pressure_bar, tp3 AS tp3_pressure_bar,
    h1 AS h1_pressure_bar, dv_pressure AS dv_pressure_bar, reservoirs AS reservoirs_pressure_bar,
    oil_temperature AS oil_temperature_celsius, motor_current AS motor_current_amps, comp <> 0 AS comp_signal,
    dv_eletric <> 0 AS dv_electric_signal, towers <> 0 AS towers_signal, mpg <> 0 AS mpg_signal, lps <> 0 AS lps_signal,
    pressure_switch <> 0 AS pressure_switch, oil_level <> 0 AS oil_level_ok, caudal_impulses <> 0 AS caudal_impulse
  FROM (SELECT COLUMNS(* EXCLUDE (row_no, unit_id, reading_ts)) AS '\0', unit_id, CASE WHEN regexp_full_match(reading_ts,
          '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(reading_ts AS TIMESTAMP) END AS ts FROM compressor_readings)
  WHERE ts >= TIMESTAMP '2020-01-01' AND ts < TIMESTAMP '2027-01-01'
), clean AS (SELECT unit_id, h, nullif(CAST(COLUMNS(* EXCLUDE (unit_id, h)) AS DOUBLE), 'nan') FROM readings
), incidents AS (
  SELECT upper(trim(unit_id)) AS unit_id, least(start_ts, coalesce(end_ts, start_ts)) AS s,
         CASE WHEN end_ts IS NULL THEN TIMESTAMP '9999-01-01' ELSE greatest(start_ts, end_ts) END AS e
  FROM (FROM unit_incidents UNION ALL FROM depot_incidents)
), hours AS (
  SELECT DISTINCT unit_id, h FROM clean c WHERE NOT EXISTS (
    FROM incidents i WHERE i.unit_id = c.unit_id AND i.s < c.h + INTERVAL 1 HOUR AND i.e >= c.h)
), past AS (
  SELECT t.unit_id, t.h, count(*) AS readings, avg(COLUMNS(c.* EXCLUDE (unit_id, h)))
  FROM hours t JOIN clean c ON c.unit_id = t.unit_id AND c.h <= t.h AND c.h > t.h - INTERVAL 24 HOUR GROUP BY t.unit_id, t.h
)
SELECT unit_id, CAST(strftime(h, '%Y%m%d%H') AS INTEGER) AS time_key, p.* EXCLUDE (unit_id, h),
       (SELECT epoch(min(s) - (p.h + INTERVAL 1 HOUR)) / 3600 FROM incidents i
        WHERE i.unit_id = p.unit_id AND s >= p.h + INTERVAL 1 HOUR) AS hours_to_failure
FROM past p
