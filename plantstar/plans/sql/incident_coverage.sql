-- Per incident: loaded compressor readings of its unit inside its interval.
WITH p AS (
  SELECT upper(trim(unit_id)) AS unit_key,
         CASE WHEN regexp_full_match(reading_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(reading_ts, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM compressor_readings
), r AS (
  SELECT * FROM p WHERE ts IS NOT NULL AND CAST(strftime(ts, '%Y%m%d%H') AS INTEGER) BETWEEN 2020010100 AND 2026123123
), i AS (
  SELECT incident_id, upper(trim(unit_id)) AS unit_key,
         CASE WHEN end_ts IS NULL THEN start_ts ELSE least(start_ts, end_ts) END AS s,
         CASE WHEN end_ts IS NOT NULL THEN greatest(start_ts, end_ts) END AS e
  FROM unit_incidents
)
SELECT i.incident_id, count(r.ts) AS covered_readings, min(r.ts) AS first_reading, max(r.ts) AS last_reading
FROM i LEFT JOIN r ON r.unit_key = i.unit_key AND r.ts >= i.s AND (i.e IS NULL OR r.ts <= i.e)
GROUP BY i.incident_id
