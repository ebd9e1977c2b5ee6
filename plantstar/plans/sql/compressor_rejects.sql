-- Compressor readings the load rejects, with the reason.
WITH p AS (
  SELECT row_no, unit_id, reading_ts,
         CASE WHEN regexp_full_match(reading_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(reading_ts, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM compressor_readings
)
SELECT row_no, unit_id, reading_ts,
       CASE WHEN ts IS NULL THEN 'bad_timestamp' ELSE 'outside_calendar' END AS reason
FROM p
WHERE ts IS NULL OR CAST(strftime(ts, '%Y%m%d%H') AS INTEGER) NOT BETWEEN 2020010100 AND 2026123123
