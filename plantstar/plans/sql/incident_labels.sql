-- Loaded compressor readings marked 'failure' when inside an incident interval of their unit.
WITH p AS (
  SELECT row_number() OVER () AS rid, trim(unit_id) AS unit_id,
         CASE WHEN regexp_full_match(reading_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(reading_ts, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM compressor_readings
), r AS (
  SELECT * FROM p WHERE ts IS NOT NULL AND CAST(strftime(ts, '%Y%m%d%H') AS INTEGER) BETWEEN 2020010100 AND 2026123123
), i AS (
  SELECT upper(trim(unit_id)) AS unit_key,
         CASE WHEN end_ts IS NULL THEN start_ts ELSE least(start_ts, end_ts) END AS s,
         CASE WHEN end_ts IS NOT NULL THEN greatest(start_ts, end_ts) END AS e
  FROM unit_incidents
)
SELECT unit_id, ts AS event_ts, CAST(strftime(ts, '%Y%m%d%H') AS INTEGER) AS time_key,
       CASE WHEN EXISTS (SELECT 1 FROM i WHERE i.unit_key = upper(r.unit_id) AND r.ts >= i.s AND (i.e IS NULL OR r.ts <= i.e))
            THEN 'failure' ELSE 'unknown' END AS label_status
FROM r
