-- Compressor readings stored after a later-timestamped reading of the same unit.
WITH p AS (
  SELECT row_number() OVER () - 1 AS position, row_no, trim(unit_id) AS unit_id,
         CASE WHEN regexp_full_match(reading_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(reading_ts, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM compressor_readings
), q AS (
  SELECT *, max(ts) OVER (PARTITION BY unit_id ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM p WHERE ts IS NOT NULL
)
SELECT row_no, unit_id, ts AS event_ts, CAST(date_diff('second', ts, ahead) AS BIGINT) AS lag_seconds
FROM q WHERE ahead > ts
