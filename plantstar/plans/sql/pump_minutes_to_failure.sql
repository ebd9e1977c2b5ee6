-- Per pump reading (file order, one minute apart): the next failing reading of the pump and the minutes until it.
WITH p AS (
  SELECT row_number() OVER () - 1 AS position, pump_id, maintenance_flag FROM pump_readings
), t AS (
  SELECT pump_id, TIMESTAMP '2024-01-01 00:00:00' + to_minutes(position) AS event_ts,
         coalesce(maintenance_flag <> 0, false) AS failing
  FROM p
), n AS (
  SELECT pump_id, event_ts,
         min(CASE WHEN failing THEN event_ts END) OVER (PARTITION BY pump_id ORDER BY event_ts
                                                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_failure_ts
  FROM t
)
SELECT pump_id, event_ts, next_failure_ts, CAST(date_diff('minute', event_ts, next_failure_ts) AS BIGINT) AS minutes_to_failure
FROM n
