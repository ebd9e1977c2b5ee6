-- Runs of consecutive failing pump readings (file order, one minute apart).
WITH p AS (
  SELECT row_number() OVER () - 1 AS position, pump_id, maintenance_flag FROM pump_readings
), r AS (
  SELECT *, TIMESTAMP '2024-01-01 00:00:00' + to_minutes(position) AS ts,
         row_number() OVER (PARTITION BY pump_id ORDER BY position) AS r_all
  FROM p
), f AS (
  SELECT *, r_all - row_number() OVER (PARTITION BY pump_id ORDER BY position) AS island
  FROM r WHERE maintenance_flag <> 0
)
SELECT pump_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings FROM f GROUP BY pump_id, island
