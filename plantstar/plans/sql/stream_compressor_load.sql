-- The compressor fact the stream writes: readings with a valid time inside the 2020-2026 calendar.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(reading_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(reading_ts, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM compressor_readings
)
SELECT trim(unit_id) AS unit_id, CAST(strftime(ts, '%Y%m%d%H') AS INTEGER) AS time_key, ts AS event_ts,
       tp2 AS tp2_pressure_bar, oil_temperature AS oil_temperature_celsius, motor_current AS motor_current_amps,
       CASE WHEN isnan(comp) THEN NULL ELSE comp <> 0 END AS comp_signal, 'unknown' AS label_status
FROM p WHERE ts IS NOT NULL AND CAST(strftime(ts, '%Y%m%d%H') AS INTEGER) BETWEEN 2020010100 AND 2026123123
